"""Helpers for selecting documents and labels and passing texts to vectorised code in chunks."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when

from feverline.functions import ColumnOrName, as_column
from feverline.llm.arrays import lengths_to_offsets, chunk_by_size

# Intermediate arrays are many times larger than the text. This size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 17
_ROW_BYTES = 32
_SPACE = ord(" ")


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Cast the text column to string, replacing nulls with an empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def document_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null texts with an empty string."""
    return documents.select(document_id(), text_or_empty().alias("text"))


def deduplicate_texts_by_id(documents: DataFrame) -> DataFrame:
    """Return one text per non-null `doc_id`, keeping the first in byte order."""
    texts_with_id = select_texts(documents).filter("doc_id IS NOT NULL")
    return texts_with_id.groupBy("doc_id").agg(F.min("text").alias("text"))


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean `label` per `doc_id`, dropping nulls and ids with conflicting labels."""
    return (
        labels.select(
            document_id(), as_column(label_col).cast("boolean").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(when(F.min("label") == F.max("label"), F.max("label")).alias("label"))
        .dropna()
    )


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, up to about `limit` bytes and `limit / 32` rows."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, limit)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: ColumnOrName,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` to chunks of texts in an Arrow UDF, passing nulls as empty strings."""

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in chunk_texts(texts, limit)]
        )

    return apply_in_chunks(text_or_empty(text))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes (zero-copy) and offsets of the texts, which must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class NormalizedTexts:
    """Texts as one array of lower-case `characters`, with non-alphanumerics replaced by spaces.

    Each text is padded with one space on either side, and `offsets` points to the leading space.
    Combining marks count as letters. `word_starts` and `word_ends` hold the word boundaries.
    """

    def __init__(self, texts: pa.Array) -> None:
        joined = f" {'  '.join(texts.to_pylist())} "
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        translation_table = np.bincount(code_points).astype(np.uint32)
        for code in np.flatnonzero(translation_table).tolist():
            is_word_char = unicodedata.category(chr(code))[0] in "LMN"
            translation_table[code] = (
                ord(chr(code).lower()[0]) if is_word_char else _SPACE
            )
        self.characters = translation_table.take(code_points)
        self.offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 2)
        boundaries = np.flatnonzero(np.diff(self.characters != _SPACE)) + 1
        self.word_starts = boundaries[::2]
        self.word_ends = boundaries[1::2]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each character position."""
        return np.searchsorted(self.offsets, positions, "right") - 1
