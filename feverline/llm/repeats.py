"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs).

A corpus-wide merge would shuffle every suffix in every round. Instead, `anchors` assigns all copies
of a window to the same bucket (the `home` column), and tasks merge the passage BWTs of a few buckets
at a time. An interval of the merged suffix order whose longest common prefix (LCP) reaches the window
length corresponds to one repeated substring.

Intermediate rows are runs of consecutive windows. A row with `content` is a candidate passage still
to be checked; a row with null `content` is a confirmed duplicate. Run boundaries depend on row order,
so each stage's input is fully sorted to make the output deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from feverline.llm import anchors, bwt
from feverline.llm.anchors import MAX_RUN_WINDOWS
from feverline.llm.arrays import (
    SpanHasher,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_by_size,
    find_runs,
)
from feverline.llm.documents import (
    select_texts,
    binary_array,
    deduplicate_texts_by_id,
    raw_bytes,
    chunk_texts,
)

_RUNS_SCHEMA = (
    "home bigint, doc_id bigint, start bigint, windows bigint, content binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_SHARDS_PER_MERGE = 4


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 1 << 13,
    home_bytes: int = 1 << 20,
    sample_share: float = 1 / 256,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by document id, then start offset. Substrings never cross documents, may
    overlap, and are matched against the original input. Returns `doc_id`, `n_bytes`, the maximal
    `removed` spans and the `kept` bytes. Removal may split a multi-byte character.

    Null text is treated as empty. Rows with null ids cannot be ordered and are dropped; for
    duplicate ids, the first text in byte order is used. Empty input gives empty output.

    The remaining parameters only affect performance: `shard_bytes` is the size of each BWT shard,
    `home_bytes` is the size above which a bucket is split, and `sample_share` is the fraction of
    documents sampled to detect frequent passages.
    """
    if not 1 <= min_bytes <= anchors.MAX_WINDOW_BYTES:
        raise ValueError(f"repeats must be 1 to {anchors.MAX_WINDOW_BYTES} bytes long")
    texts = deduplicate_texts_by_id(documents)
    common_filter = anchors.build_common_anchor_filter(
        select_texts(documents), min_bytes, sample_share
    )
    candidates = anchors.find_candidate_runs(
        texts.sortWithinPartitions("doc_id"), min_bytes, common_filter
    )
    candidate_docs = texts.join(
        _group_runs_by_document(candidates), "doc_id"
    ).sortWithinPartitions("doc_id")
    runs = candidate_docs.mapInArrow(
        partial(_extract_passages, min_bytes), _RUNS_SCHEMA
    )
    # Oversized buckets are deduplicated in chunks. A second pass regroups their remaining windows by hash.
    for limit in (home_bytes, math.inf):
        partitioned = runs.repartition("home").sortWithinPartitions(
            "home", "doc_id", "start"
        )
        runs = partitioned.mapInArrow(
            partial(_find_repeats_by_bucket, min_bytes, shard_bytes, limit),
            _RUNS_SCHEMA,
        )
    duplicates = _group_runs_by_document(runs.select("doc_id", "start", "windows"))
    return texts.join(duplicates, "doc_id", "left").mapInArrow(
        partial(_remove_repeated_spans, min_bytes), _RESULT_SCHEMA
    )


def flag_repeated_windows(
    passages: pa.Array, window: int, shard_bytes: int
) -> np.ndarray:
    """Return a mask over all windows, in passage order, marking duplicates of an earlier window."""
    content, offsets = raw_bytes(passages)
    alphabet = np.cumsum(np.bincount(content) > 0).astype(np.uint16)
    symbols = np.insert(alphabet[content], offsets[1:], 0)
    lengths = np.diff(offsets)
    bounds = lengths_to_offsets(lengths + 1)
    shards = [
        bwt.transform(symbols[bounds[chunk.start] : bounds[chunk.stop]], window)
        for chunk in chunk_by_size(lengths + 1, shard_bytes)
    ]
    suffixes, lcp = bwt.merge_shards(shards, window)
    interval_starts = np.flatnonzero(lcp < window)
    is_repeat = np.ones(len(symbols), bool)
    is_repeat[np.minimum.reduceat(suffixes, interval_starts)] = False
    return is_repeat[expand_ranges(bounds[:-1], lengths - window + 1)]


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    run = struct(*[name for name in runs.columns if name != "doc_id"])
    return runs.groupBy("doc_id").agg(sort_array(collect_list(run)).alias("runs"))


def _build_runs_batch(
    buckets, doc_ids, starts, n_windows, content: pa.Array | None
) -> pa.RecordBatch:
    content = pa.nulls(len(buckets), pa.binary()) if content is None else content
    return pa.record_batch(
        [
            buckets,
            doc_ids,
            starts.astype(np.int64),
            n_windows.astype(np.int64),
            content,
        ],
        ["home", "doc_id", "start", "windows", "content"],
    )


def _flatten_runs(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Flatten `runs` into an array of parent row indices followed by one array per run field."""
    row_idx = lengths_to_segment_ids(
        batch["runs"].value_lengths().fill_null(0).to_numpy()
    )
    return [
        row_idx,
        *(f.to_numpy(zero_copy_only=False) for f in batch["runs"].flatten().flatten()),
    ]


def _extract_substrings(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return binary_array(
        content[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract passages from adjacent runs in the same bucket, deduplicating frequent ones per batch."""
    for batch in batches:
        common_passages = []
        for chunk in chunk_texts(batch["text"]):
            row_idx, starts, n_windows, buckets, is_common = _flatten_runs(batch[chunk])
            content, offsets = raw_bytes(batch["text"][chunk])
            cumulative_gaps = starts - lengths_to_offsets(n_windows)[:-1]
            first_idx, _ = find_runs(
                row_idx, buckets, cumulative_gaps, starts // MAX_RUN_WINDOWS
            )
            row_idx = row_idx[first_idx]
            starts = starts[first_idx]
            n_windows = np.add.reduceat(n_windows, first_idx)
            substrings = _extract_substrings(
                content, offsets[row_idx] + starts, n_windows + window - 1
            )
            doc_ids = batch["doc_id"][chunk].take(row_idx)
            passages = _build_runs_batch(
                buckets[first_idx], doc_ids, starts, n_windows, substrings
            )
            common_passages.append(passages.filter(is_common[first_idx]))
            yield passages.filter(~is_common[first_idx])
        yield from _deduplicate_passages(
            _sort_by_corpus_order(pa.concat_batches(common_passages))
        )


def _sort_by_corpus_order(passages: pa.RecordBatch) -> pa.RecordBatch:
    return passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])


def _deduplicate_passages(passages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    _, first_idx = np.unique(
        passages["content"].dictionary_encode().indices, return_index=True
    )
    yield passages.take(first_idx)
    doc_ids, starts, n_windows = (
        np.delete(column, first_idx) for column in passages.columns[1:4]
    )
    yield _build_runs_batch(doc_ids, doc_ids, starts, n_windows, None)


def _find_repeats_by_bucket(
    window: int, shard_bytes: int, limit: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicates in passages sorted by bucket, buffering at most `limit` bytes between batches."""
    find_repeats = partial(_find_repeats_in_batch, window, shard_bytes)
    pending, split_bucket = [], None
    for batch in batches:
        yield batch.filter(batch["content"].is_null())
        batch = pa.concat_batches([*pending, batch.filter(batch["content"].is_valid())])
        if not batch.num_rows:
            continue
        buckets = batch["home"].to_numpy()
        first_idx, counts = find_runs(buckets)
        bucket_sizes = np.add.reduceat(_sizes(batch), first_idx)
        is_split = np.repeat(
            (bucket_sizes > limit) | (buckets[first_idx] == split_bucket), counts
        )
        split_bucket, n_ready = (
            (buckets[-1], len(buckets)) if is_split[-1] else (None, first_idx[-1])
        )
        pending = [batch[n_ready:]]
        yield from find_repeats(
            batch[:n_ready].filter(~is_split[:n_ready]), whole_homes=True
        )
        yield from find_repeats(batch.filter(is_split), whole_homes=False)
    for batch in pending:
        yield from find_repeats(batch, whole_homes=True)


def _sizes(passages: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(passages["content"]).to_numpy()


def _find_repeats_in_batch(
    window: int, shard_bytes: int, batch: pa.RecordBatch, whole_homes: bool
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate runs. For partial buckets, also yield each remaining window rekeyed by its hash."""
    group_starts = (
        find_runs(batch["home"].to_numpy())[0]
        if whole_homes
        else np.arange(batch.num_rows)
    )
    bounds = np.append(group_starts, batch.num_rows)
    for chunk in chunk_by_size(
        np.add.reduceat(_sizes(batch), group_starts), _SHARDS_PER_MERGE * shard_bytes
    ):
        passages = _sort_by_corpus_order(
            batch[bounds[chunk.start] : bounds[chunk.stop]]
        )
        doc_ids, starts, n_windows = (
            column.to_numpy() for column in passages.columns[1:4]
        )
        passage_idx = lengths_to_segment_ids(n_windows)
        positions = expand_ranges(starts, n_windows)
        is_repeat = flag_repeated_windows(passages["content"], window, shard_bytes)
        first_idx, lengths = find_runs(passage_idx, is_repeat)
        first_idx, lengths = (
            first_idx[is_repeat[first_idx]],
            lengths[is_repeat[first_idx]],
        )
        repeat_doc_ids = doc_ids[passage_idx[first_idx]]
        yield _build_runs_batch(
            repeat_doc_ids, repeat_doc_ids, positions[first_idx], lengths, None
        )
        if not whole_homes:
            content, offsets = raw_bytes(passages["content"])
            window_offsets = expand_ranges(offsets[:-1], n_windows)[~is_repeat]
            buckets = (
                SpanHasher(content)
                .spans(window_offsets, window_offsets + window)
                .view(np.int64)
            )
            ones = np.ones_like(window_offsets)
            substrings = _extract_substrings(content, window_offsets, window * ones)
            yield _build_runs_batch(
                buckets,
                doc_ids[passage_idx[~is_repeat]],
                positions[~is_repeat],
                ones,
                substrings,
            )


def _remove_repeated_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each document's duplicate windows into byte spans and remove them from its text."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"], 1 << 21):
            row_idx, starts, n_windows = _flatten_runs(batch[chunk])
            content, offsets = raw_bytes(batch["text"][chunk])
            ends = starts + n_windows + window - 1
            first_idx, counts = find_runs(row_idx, np.cumsum(starts > np.roll(ends, 1)))
            row_idx = row_idx[first_idx]
            starts = starts[first_idx]
            ends = ends[first_idx + counts - 1]
            bounds = (np.stack([starts, ends]) + offsets[row_idx]).T.ravel()
            segment_lengths = np.diff(bounds, prepend=0, append=len(content))
            keep_mask = np.repeat(
                np.arange(len(segment_lengths)) % 2 == 0, segment_lengths
            )
            span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
            spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
            cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "n_bytes": np.diff(offsets),
                    "removed": pa.ListArray.from_arrays(span_offsets, spans),
                    "kept": binary_array(
                        content[keep_mask], offsets - cumulative_removed
                    ),
                }
            )
