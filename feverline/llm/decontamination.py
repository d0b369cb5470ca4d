"""Detect and remove documents that overlap with benchmark items.

Items are split into size-bounded blocks and shipped to the tasks that scan the documents, so the
search never shuffles document text. See `benchmark_index` for the algorithm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    md5,
    octet_length,
    struct,
)

from feverline.llm.arrays import find_runs
from feverline.llm.benchmark_index import BenchmarkIndex
from feverline.llm.documents import (
    NormalizedTexts,
    select_texts,
    document_id,
    text_or_empty,
    chunk_texts,
)
from feverline.primitives.joins import lookup_join
from feverline.primitives.ordering import add_running_totals
from feverline.sources.scratch import materialise_to_parquet

_OVERLAPS_SCHEMA = """doc_id bigint, text_md5 string, item_id bigint,
    start bigint, end bigint, distance int, similarity double"""
# Per-item overhead of the index entries, in equivalent bytes of text.
_ITEM_BYTES = 100


def find_overlaps(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    max_distance: int = 15,
    block_bytes: int = 1 << 22,
) -> DataFrame:
    """Return one row per document and matching benchmark item (`item_id`, `text`).

    A match is a window of the item's length whose SimHash differs from the item's by at most
    `max_distance` bits, and whose shingles have a weighted Jaccard `similarity` of at least
    `min_similarity`. At a similarity of 0.8, the default distance gives about 97% recall. Case and
    punctuation are ignored. `start` and `end` locate the most similar window, with ties going to
    the earliest. An item with fewer words than a shingle must match word for word.

    Texts and items that are null or have no words never match. Duplicate items count once,
    duplicate documents are each reported, null ids are preserved, and empty inputs produce no rows.
    The documents are scanned once per `block_bytes` of items.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    texts_df = select_texts(documents_df)
    overlap_dfs = [
        documents_df.sparkSession.createDataFrame([], _OVERLAPS_SCHEMA).limit(0)
    ]
    for items in _iter_benchmark_blocks(benchmark_df, block_bytes):
        search = _make_search_task(items, shingle_words, max_distance, min_similarity)
        overlap_dfs.append(
            materialise_to_parquet(texts_df.mapInArrow(search, _OVERLAPS_SCHEMA))
        )
    return reduce(DataFrame.unionByName, overlap_dfs)


def contamination_report(documents_df: DataFrame, overlaps_df: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, including null, with its `contaminated` flag and best match."""
    match_cols = ["item_id", "start", "end", "distance", "similarity"]
    matches_df = overlaps_df.groupBy("doc_id").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.min(struct(-col("similarity"), *match_cols)).alias("best"),
    )
    return lookup_join(
        documents_df.select(document_id()).distinct(), matches_df, ["doc_id"]
    ).select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *[col("best")[name].alias(name) for name in match_cols],
    )


def drop_contaminated(documents_df: DataFrame, overlaps_df: DataFrame) -> DataFrame:
    """Drop contaminated rows, matching on text hash rather than id. Columns are unchanged."""
    hashed_df = documents_df.select(
        md5(text_or_empty()).alias("text_md5"), struct("*").alias("row")
    )
    return lookup_join(
        hashed_df, overlaps_df.select("text_md5").distinct(), ["text_md5"], "anti"
    ).select("row.*")


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield deduplicated items in blocks that exceed `block_bytes` by at most one item."""
    items_df = benchmark_df.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    sort_cols = ["item_id", md5("text")]
    item_size = octet_length("text") + _ITEM_BYTES
    cumulative_df = add_running_totals(
        items_df.distinct(), sort_cols, {"through": item_size}
    )
    blocks_df = materialise_to_parquet(
        cumulative_df.withColumn("block", expr(f"through DIV {block_bytes}"))
    )
    for (block_id,) in sorted(blocks_df.select("block").distinct().collect()):
        yield blocks_df.filter(col("block") == block_id).toArrow()


def _make_search_task(
    items: pa.Table, shingle_words: int, max_distance: int, min_similarity: float
):
    """Build a `mapInArrow` function that searches document batches for one block of items."""
    item_ids = items["item_id"].combine_chunks()
    item_texts = items["text"].combine_chunks()
    normalized = NormalizedTexts(item_texts)
    widths = np.diff(np.searchsorted(normalized.word_starts, normalized.offsets)).clip(
        max=shingle_words
    )
    indexes = []
    for width in set(widths.tolist()) - {0}:
        width_mask = widths == width
        index = BenchmarkIndex(
            item_texts.filter(width_mask), width, max_distance, min_similarity
        )
        indexes.append((index, item_ids.filter(width_mask)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_texts(batch["text"]):
                texts = NormalizedTexts(batch["text"][rows])
                for index, ids in indexes:
                    if windows := [
                        _select_best_windows(matches) for matches in index.search(texts)
                    ]:
                        yield _build_overlap_batch(
                            _select_best_windows(pa.concat_batches(windows)),
                            batch[rows],
                            ids,
                        )

    return search


def _select_best_windows(windows: pa.RecordBatch) -> pa.RecordBatch:
    text_idx, item_idx, similarity, starts = (
        windows[name].to_numpy() for name in ("text", "item", "similarity", "start")
    )
    order = np.lexsort((starts, -similarity, item_idx, text_idx))
    return windows.take(order[find_runs(text_idx[order], item_idx[order])[0]])


def _build_overlap_batch(
    windows: pa.RecordBatch, batch: pa.RecordBatch, item_ids: pa.Array
) -> pa.RecordBatch:
    rows = windows["text"].to_pylist()
    digests = {
        row: hashlib.md5(batch["text"][row].as_buffer()).hexdigest()
        for row in set(rows)
    }
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(windows["text"]),
            "text_md5": pa.array([digests[row] for row in rows], pa.string()),
            "item_id": item_ids.take(windows["item"]),
            **{
                name: windows[name]
                for name in ("start", "end", "distance", "similarity")
            },
        }
    )
