"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Each distinct fingerprint is indexed in one hash table per segment, and probes those tables within a
small Hamming ball around its own segments. Candidate pairs are then verified on all 64 bits. Exact
duplicates share a fingerprint, so even a very large group of them is a single entry.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    map_from_arrays,
    md5,
    struct,
    to_json,
    xxhash64,
)

from feverline.functions import ColumnOrName
from feverline.llm.arrays import expand_ranges, chunk_by_size, rebatch_by_key
from feverline.llm.documents import CHUNK_BYTES, document_id, map_texts, text_or_empty
from feverline.llm.hamming import ALL_BITS, BITS, segment_balls, split_mask
from feverline.primitives.components import connected_components
from feverline.primitives.joins import lookup_join, with_aggregates
from feverline.primitives.ordering import top_n_per_group
from feverline.sources.scratch import materialise_to_parquet

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_PAIRS_PER_CHUNK = 1 << 20
_CHUNK_PATTERN = re.compile(rb".{1,%d}\S*" % CHUNK_BYTES, re.S)


def fingerprint(
    text: ColumnOrName = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Shingles are weighted by frequency. A text
    with fewer than `shingle_words` words is a single shingle; null or blank text has fingerprint 0.
    """

    def compute_simhash(content: bytes) -> bytes:
        bit_counts = np.zeros(BITS, np.uint32)
        n_shingles = 0
        for shingles in _iter_shingle_chunks(content, shingle_words):
            hashes = b"".join(
                map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
            )
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint32)
            n_shingles += len(bits)
        return np.packbits(bit_counts > n_shingles // 2).tobytes()

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            np.frombuffer(b"".join(map(compute_simhash, contents)), ">i8").astype(
                np.int64
            )
        )

    return map_texts(compute_fingerprints, "bigint", text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. `component_id` is
    the smallest id in the connected component, or null if all its ids are null. Rows with duplicate
    or null ids are included, and null or empty texts are linked like any other. Empty input gives
    empty output.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    return add_components(
        documents.select(document_id(), fingerprint_col), max_distance
    )


def add_components(df: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add `component_id` to a narrow DataFrame with `doc_id` and `fingerprint` columns."""
    df = materialise_to_parquet(df.drop("component_id"))
    groups = materialise_to_parquet(
        _group_fingerprints(df, col("doc_id"), max_distance)
    )
    components = with_aggregates(groups, ["group"], component_id=F.min("first"))
    return lookup_join(
        df, components.select("fingerprint", "component_id"), ["fingerprint"]
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with its columns unchanged.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row content.
    """
    digest = md5(concat_ws(":", col("doc_id").cast("string"), lit(""), text_or_empty()))
    row_key = struct(
        isnull("doc_id").alias("no_id"), document_id(), digest.alias("digest")
    )
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialise_to_parquet(
        documents.select(row_key.alias("identity"), fingerprint_col)
    )
    groups = _group_fingerprints(fingerprints, col("identity"), max_distance)
    canonical_digests = groups.groupBy("group").agg(
        F.min("first")["digest"].alias("digest")
    )
    keyed_docs = documents.select(digest.alias("digest"), struct("*").alias("row"))
    tie_breaker = xxhash64(to_json(col("row").withField("text", isnull("row.text"))))
    deduplicated = top_n_per_group(keyed_docs, ["digest"], [tie_breaker], 1, "copy")
    return deduplicated.join(canonical_digests, "digest", "semi").select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int | None = None,
    max_bucket_rows: int = 4096,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full near-duplicate graph.

    Nodes are distinct `fingerprint` values. Tasks reduce verified pairs to spanning trees, so dense
    groups yield few edges. Buckets with more than `max_bucket_rows` entries and probes are split on
    additional bits without losing matches. `n_segments` defaults to the minimum needed for Hamming
    balls of radius 1.
    """
    hamming_balls = segment_balls(max_distance, n_segments or max_distance // 2 + 1)
    flips = [(mask, flip) for mask, ball in hamming_balls.items() for flip in ball]
    probe_masks = arrays_zip(*map(_bit_array, zip(*flips))).cast(
        "array<struct<mask:long,flip:long>>"
    )
    # Matching is symmetric, so probe only from the fingerprint with the lower segment value.
    probes = (
        fingerprints.select("fingerprint", inline(probe_masks))
        .select("fingerprint", "mask", expr("fingerprint ^ flip").alias("sought"))
        .filter("sought >= fingerprint")
    )
    # Row order determines the spanning edges, so sort to keep task retries deterministic.
    return (
        _split_skewed_buckets(probes, set(hamming_balls), max_distance, max_bucket_rows)
        .select(
            _bucket_key(), "fingerprint", expr("sought = fingerprint").alias("is_entry")
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint", "is_entry")
        .mapInArrow(
            lambda batches: _verify_candidate_pairs(batches, max_distance),
            "a bigint, b bigint",
        )
    )


def _iter_shingle_chunks(
    content: bytes, shingle_words: int
) -> Iterator[Iterable[tuple[bytes, ...]]]:
    """Yield a text's shingles in chunks to limit memory use on large texts."""
    words = []
    for chunk in _CHUNK_PATTERN.finditer(content):
        if chunk_words := chunk[0].lower().split():
            words = words[max(len(words) - shingle_words + 1, 0) :] + chunk_words
            yield zip(*(words[offset:] for offset in range(shingle_words)))
    if 0 < len(words) < shingle_words:
        yield [tuple(words)]


def _group_fingerprints(df: DataFrame, row_key: Column, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum row key (`first`) and component (`group`)."""
    distinct = materialise_to_parquet(
        df.groupBy("fingerprint").agg(F.min(row_key).alias("first"))
    )
    components = connected_components(link_fingerprints(distinct, max_distance))
    joined = lookup_join(
        distinct, components.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    return joined.withColumn("group", coalesce("component", "fingerprint")).drop(
        "component"
    )


def _bit_array(masks: Iterable[int]) -> Column:
    signed_masks = np.array(list(masks), np.uint64).view(np.int64).tolist()
    return from_json(lit(str(signed_masks)), "array<bigint>")


def _bucket_key() -> Column:
    return expr("xxhash64(mask, sought & mask)").alias("bucket")


def _split_skewed_buckets(
    probes: DataFrame, masks: set[int], radius: int, limit: int
) -> DataFrame:
    """Split skewed buckets by widening their masks until none exceeds `limit` or too few bits remain.

    The bits outside a mask are split into `radius + 1` parts. By the pigeonhole principle,
    fingerprints within the radius match on at least one whole part, so they still share a bucket.
    """
    unskewed_dfs = []
    while min(BITS - mask.bit_count() for mask in masks) > radius:
        skewed_buckets = materialise_to_parquet(
            probes.groupBy(_bucket_key()).count().filter(col("count") > limit)
        )
        if skewed_buckets.isEmpty():
            break
        keyed_probes = probes.select("*", _bucket_key())
        unskewed_dfs.append(
            lookup_join(keyed_probes, skewed_buckets, ["bucket"], "anti").drop("bucket")
        )
        wider_masks = {
            m: [m | part for part in split_mask(ALL_BITS ^ m, radius + 1)]
            for m in masks
        }
        mask_lookup = map_from_arrays(
            _bit_array(wider_masks), array(*map(_bit_array, wider_masks.values()))
        )
        skewed_probes = lookup_join(
            keyed_probes, skewed_buckets, ["bucket"], "semi"
        ).drop("bucket")
        probes = materialise_to_parquet(
            skewed_probes.withColumn("mask", explode(mask_lookup[col("mask")]))
        )
        masks = {mask for parts in wider_masks.values() for mask in parts}
    return reduce(DataFrame.unionByName, unskewed_dfs, probes)


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its bucket's entries and yield spanning edges for pairs within `radius`."""
    for batch in rebatch_by_key(batches, "bucket"):
        buckets, fingerprints, is_entry = (
            c.to_numpy(zero_copy_only=False) for c in batch.columns
        )
        entries = fingerprints[is_entry]
        entry_buckets = buckets[is_entry]
        first_idx = np.searchsorted(entry_buckets, buckets)
        n_candidates = np.searchsorted(entry_buckets, buckets, "right") - first_idx
        for chunk in chunk_by_size(n_candidates, _PAIRS_PER_CHUNK):
            a = np.repeat(fingerprints[chunk], n_candidates[chunk])
            b = entries[expand_ranges(first_idx[chunk], n_candidates[chunk])]
            is_match = (a != b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= radius)
            if is_match.any():
                yield _spanning_edges(a[is_match], b[is_match])


def _spanning_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[root[is_non_root]]})
