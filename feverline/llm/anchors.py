"""Co-locate identical windows of a corpus without shuffling text that occurs only once.

A window's anchor is its minimizer: the lowest-hashing substring of one third of its length.
Identical windows have identical anchors, so a window with a unique anchor cannot be a duplicate.
The rest are assigned a bucket (the `home` column) determined only by the anchor's first occurrence.
A duplicated span is therefore shuffled as a few long passages.

Substrings that appear in many documents have the lowest priority as anchors. This avoids the skew
of sending all the text around a common line to one bucket. Common substrings are identified from a
sample, which affects only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from feverline.llm.arrays import SpanHasher, mix64, find_runs, rebatch_by_key
from feverline.llm.documents import raw_bytes, chunk_texts

BUCKET_BYTES = 512
MAX_RUN_WINDOWS = 4096
_POSITION_BITS = 20
_WINDOWS_PER_CHUNK = 1 << 18
MAX_WINDOW_BYTES = 1 << 16
_MIN_COMMON_SAMPLE_COUNT = 3
_MAX_FILTER_WORDS = 1 << 21


def build_common_anchor_filter(
    texts_df: DataFrame, window: int, sample_fraction: float
) -> np.ndarray:
    """Build a bitmap filter (at most 16 MB) of candidate anchors found in several sampled texts."""

    def extract_distinct_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for text in (text for batch in batches for text in batch["text"]):
            hasher = SpanHasher(np.frombuffer(text.as_buffer(), np.uint8))
            hashes = np.sort(hasher.sliding(_anchor_bytes(window)).view(np.int64))
            yield pa.record_batch({"hash": hashes[find_runs(hashes)[0]]})

    nonzero_words = (
        texts_df.select("text")
        .sample(sample_fraction, seed=0)
        .mapInArrow(extract_distinct_hashes, "hash bigint")
        .groupBy("hash")
        .count()
        .filter(col("count") >= _MIN_COMMON_SAMPLE_COUNT)
        .groupBy(expr(f"shiftright(hash, 6) & {_MAX_FILTER_WORDS - 1} AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(
        min(_MAX_FILTER_WORDS, 1 << nonzero_words.num_rows.bit_length()), np.int64
    )
    np.bitwise_or.at(
        bitmap,
        nonzero_words["word"].to_numpy() % len(bitmap),
        nonzero_words["bits"].to_numpy(),
    )
    return bitmap.view(np.uint64)


def find_candidate_runs(
    texts_df: DataFrame, window: int, common: np.ndarray
) -> DataFrame:
    """Return runs of potentially duplicated windows, each with its bucket in `home`.

    A run is `windows` consecutive windows starting at byte `start` of `doc_id`. `is_common` marks
    runs that contain only common substrings. These are assumed to be shared without being counted,
    so no single task receives all the runs of a hot anchor.
    """
    runs_df = texts_df.mapInArrow(
        partial(_extract_anchor_runs, window, common),
        "key bigint, doc_id bigint, start int, windows int, places int",
    )
    partitioned_df = runs_df.repartition("key").sortWithinPartitions("key")
    return partitioned_df.mapInArrow(
        _assign_buckets,
        "doc_id bigint, start int, windows int, home bigint, is_common boolean",
    )


def _assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "key"):
        keys, doc_ids, starts, window_counts, occurrences = (
            column.to_numpy() for column in batch.columns
        )
        group_starts, group_sizes = find_runs(keys)
        first_rows = np.repeat(
            np.lexsort((starts, doc_ids, keys))[group_starts], group_sizes
        )
        first_buckets = (
            mix64(doc_ids[first_rows]).view(np.int64)
            + starts[first_rows] // BUCKET_BYTES
        )
        is_common = occurrences == 0
        buckets = np.where(
            is_common, _salt_common_anchors(keys, doc_ids, is_common), first_buckets
        )
        is_shared = is_common | np.repeat(
            np.add.reduceat(occurrences, group_starts) > 1, group_sizes
        )
        yield pa.record_batch(
            [doc_ids, starts, window_counts, buckets, is_common],
            ["doc_id", "start", "windows", "home", "is_common"],
        ).filter(is_shared)


def _salt_common_anchors(
    anchors: np.ndarray, doc_ids: np.ndarray, is_common: np.ndarray
) -> np.ndarray:
    """Salt common anchors with the document id. Applying this again removes the salt."""
    return anchors ^ doc_ids * is_common


def _anchor_bytes(window: int) -> int:
    return max(1, window // 3)


def _extract_anchor_runs(
    window: int, common: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows sharing an anchor; `places` counts its occurrences (0 if common)."""
    for batch in batches:
        for rows in chunk_texts(batch["text"]):
            content, offsets = raw_bytes(batch["text"][rows])
            doc_ids = batch["doc_id"][rows].to_numpy()
            for chunk_start in range(0, len(content) - window + 1, _WINDOWS_PER_CHUNK):
                chunk = content[
                    chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1
                ]
                yield _extract_chunk_runs(
                    chunk, offsets - chunk_start, doc_ids, window, common
                )


def _extract_chunk_runs(
    content: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    window: int,
    common: np.ndarray,
) -> pa.RecordBatch:
    hashes = SpanHasher(content).sliding(_anchor_bytes(window))
    min_keys = _sliding_minimum(
        _anchor_sort_keys(hashes, common), window - _anchor_bytes(window) + 1
    )
    is_boundary = np.concatenate([[True], min_keys[1:] != min_keys[:-1], [True]])
    is_boundary[
        np.concatenate([offsets, offsets - window + 1]).clip(0, len(min_keys))
    ] = True
    bounds = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_text = bounds[:-1] + window <= offsets[text_idx + 1]
    min_keys = min_keys[bounds[:-1][in_text]]
    window_counts = np.diff(bounds)[in_text]
    text_idx = text_idx[in_text]
    starts = bounds[:-1][in_text] - offsets[text_idx]
    anchors = hashes[min_keys & (1 << _POSITION_BITS) - 1]

    # Periodic text repeats the same anchor, so merge adjacent runs to avoid a row per occurrence.
    first_rows, occurrences = find_runs(text_idx, anchors, starts // MAX_RUN_WINDOWS)
    doc_ids = doc_ids[text_idx[first_rows]]
    is_common = min_keys[first_rows] >> 63 == 1
    return pa.record_batch(
        {
            "key": _salt_common_anchors(
                anchors[first_rows].view(np.int64), doc_ids, is_common
            ),
            "doc_id": doc_ids,
            "start": starts[first_rows].astype(np.int32),
            "windows": np.add.reduceat(window_counts, first_rows).astype(np.int32),
            "places": np.where(is_common, 0, occurrences).astype(np.int32),
        }
    )


def _anchor_sort_keys(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Build keys that sort substrings by whether they are common, then by hash and position."""
    keys = (
        common.take((hashes >> 6).view(np.int64) & len(common) - 1)
        >> (hashes & 63)
        << 63
    )
    keys |= hashes >> _POSITION_BITS + 1 << _POSITION_BITS
    keys |= np.arange(len(hashes), dtype=np.uint64)
    return keys


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
