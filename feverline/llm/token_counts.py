"""Token counts per field or section, computed by tokenizing the whole document once.

Tokenizing sections separately produces different tokens than a model sees, and the counts do not
sum to the total. Instead, the document's token spans are joined to its section spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from feverline.functions import ColumnOrName, as_column
from feverline.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_runs,
)
from feverline.llm.documents import document_id, text_or_empty, chunk_texts
from feverline.llm.tokenizing import ENCODING_BYTES, Encoder, share_encoder

RULES = ("first", "last", "largest", "proportional")
_SENTENCE = r"[^.!?\n]++[.!?\s]*+|[.!?\s]++"
_RESULT_SCHEMA = """doc_id bigint, n_tokens bigint, n_crossing bigint, n_unattributed bigint,
    sections array<struct<name: string, start: bigint, end: bigint, tokens: double>>"""


def sentences(text: ColumnOrName = "text") -> Column:
    """Return one section per sentence, including trailing whitespace. Newlines end sentences."""
    matches = regexp_extract_all(text_or_empty(text), lit(_SENTENCE), 0)
    return transform(matches, lambda sentence: _section_struct("sentence", sentence))


def join_fields(
    fields: Mapping[str, ColumnOrName], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated fields (nulls as empty) and their sections, including separators."""
    parts = [
        part
        for name, field in fields.items()
        for part in (("separator", lit(separator)), (name, text_or_empty(field)))
    ][1:]
    return concat(*[text for _, text in parts]), array(
        *[_section_struct(*part) for part in parts]
    )


def attribute_tokens(
    documents: DataFrame,
    sections: ColumnOrName,
    rule: str = "largest",
    tokenizer_path: str | None = None,
    text: ColumnOrName = "text",
) -> DataFrame:
    """Count each row's tokens and attribute them to its sections, without a shuffle.

    `sections` is an array of (name, length in code points), contiguous from the start of the text.
    `n_crossing` counts tokens that overlap several sections. `rule` assigns each such token to the
    `first` or `last` section, to the one with the `largest` overlap (the first on a tie), or to all
    in `proportional` shares. The section token counts and `n_unattributed` sum to `n_tokens`.

    Null text and null sections are treated as empty, and null or negative lengths as 0. Sections
    are truncated at the end of the text. Every input row produces one output row, including
    duplicates and rows with a null id. Empty input produces empty output.
    """
    if rule not in RULES:
        raise ValueError(f"the rule must be one of {', '.join(RULES)}")
    get_encoder = share_encoder(tokenizer_path)

    def attribute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], ENCODING_BYTES):
                yield _attribute_batch(batch[chunk], get_encoder(), rule)

    sections_col = as_column(sections).cast(
        "array<struct<name: string, length: bigint>>"
    )
    input_df = documents.select(
        document_id(), text_or_empty(text).alias("text"), sections_col.alias("parts")
    )
    return input_df.mapInArrow(attribute_partition, _RESULT_SCHEMA)


def _section_struct(name: str, text: Column) -> Column:
    return struct(lit(name).alias("name"), length(text).alias("length"))


def _attribute_batch(
    batch: pa.RecordBatch, encoder: Encoder, rule: str
) -> pa.RecordBatch:
    text_lengths = pc.utf8_length(batch["text"]).to_numpy()
    section_counts = batch["parts"].value_lengths().fill_null(0).to_numpy()
    names, lengths = batch["parts"].flatten().flatten()
    text_indices = lengths_to_segment_ids(section_counts)
    boundaries = lengths_to_offsets(lengths.fill_null(0).to_numpy().clip(0, 2**31))
    base_offsets = boundaries[lengths_to_offsets(section_counts)[text_indices]]
    starts, ends = np.minimum(
        [boundaries[:-1], boundaries[1:]] - base_offsets, text_lengths[text_indices]
    )

    *token_spans, token_offsets = encoder.spans(batch["text"])
    text_starts = lengths_to_offsets(text_lengths)[text_indices]
    token_indices, section_indices, overlaps = _join_tokens_to_sections(
        *token_spans, starts + text_starts, ends + text_starts
    )
    sections_per_token = np.bincount(token_indices, minlength=token_offsets[-1])
    is_crossing = sections_per_token[token_indices] > 1
    shares = np.ones(len(token_indices))
    shares[is_crossing] = _allocate_token_shares(
        token_indices[is_crossing], overlaps[is_crossing], rule
    )
    section_totals = np.bincount(section_indices, shares, len(starts)).astype(
        np.float64
    )

    def count_per_text(token_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(token_mask), token_offsets))

    fields = {"name": names, "start": starts, "end": ends, "tokens": section_totals}
    section_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(token_offsets),
            "n_crossing": count_per_text(sections_per_token > 1),
            "n_unattributed": count_per_text(sections_per_token == 0),
            "sections": pa.ListArray.from_arrays(
                lengths_to_offsets(section_counts), section_structs
            ),
        }
    )


def _join_tokens_to_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Interval-join sorted tokens and sections, returning indices and overlaps in section order."""
    first_tokens = np.searchsorted(token_ends, starts, "right")
    match_counts = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_tokens, 0
    )
    token_indices = expand_ranges(first_tokens, match_counts)
    section_indices = lengths_to_segment_ids(match_counts)
    overlap_ends = np.minimum(token_ends[token_indices], ends[section_indices])
    return (
        token_indices,
        section_indices,
        overlap_ends - np.maximum(token_starts[token_indices], starts[section_indices]),
    )


def _allocate_token_shares(
    token_indices: np.ndarray, overlaps: np.ndarray, rule: str
) -> np.ndarray:
    """Return the fraction of the token allocated to each (token, section) pair."""
    if rule == "proportional":
        return overlaps / np.bincount(token_indices, overlaps)[token_indices]
    positions = np.arange(len(token_indices))
    sort_key = {"first": positions, "last": -positions, "largest": -overlaps}[rule]
    order = np.lexsort((sort_key, token_indices))
    return np.isin(positions, order[find_runs(token_indices[order])[0]])
