"""Builders for small test corpora. All words and documents are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

_SYLLABLES = (
    "ka",
    "lo",
    "mir",
    "ten",
    "ou",
    "shé",
    "dra",
    "vi",
    "pon",
    "ße",
    "ult",
    "na",
)

# Null, empty and blank strings, varied whitespace and casing, and 1- to 4-byte UTF-8 characters.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS\n",
    "  ÉCOLE İ ǅ\xa0no-break em\x1cfile\x85next  ",
    "nul\x00inside 漢字かな 🙂🙂 é it's we'll 3.14\r\n\r\n",
    "x" * 5000,
)

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "predicted",
        "label",
        "fingerprint",
        "component_id",
        "group",
        "identity",
        "row",
    ),
    *(
        "copy",
        "first",
        "count",
        "token",
        "words",
        "windows",
        "stratum",
        "kept",
        "spans",
        "start",
    ),
    *(
        "text_md5",
        "item_id",
        "home",
        "runs",
        "parts",
        "pool",
        "draw",
        "shard",
        "_row_key",
        "a.b c",
    ),
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with consecutive ids starting at 0."""
    return make_documents(spark, enumerate(texts))


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) rows, adding `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, a duplicate row, a conflicting id and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**63), random_text(1, 60_000)),
        *[(50, random_text(2, 40))] * 2,
        (51, random_text(3, 40)),
        (51, random_text(4, 40)),
        (None, random_text(5, 40)),
    ]


def first_text_by_id(rows: Iterable[Sequence]) -> dict[int, str]:
    """Map each non-null id, ascending, to its first text in byte order, as keyed operators do."""
    sorted_rows = sorted(
        (key, (text or "").encode()) for key, text in rows if key is not None
    )
    return {
        key: text.decode() for key, text in sorted(dict(reversed(sorted_rows)).items())
    }


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
