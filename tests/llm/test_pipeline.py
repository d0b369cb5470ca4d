"""Tests for the corpus pipeline using injected cases. The toxic phrase and password are fake."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.building import new_session, write_table
from tests.llm.building import (
    sort_rows,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BENCHMARK_ITEM = random_text(77, 30)
TOXIC_IDS = range(100, 300, 4)
INJECTED_TEXTS = {
    300: random_text(101, 40).replace("k", "K"),
    301: f"{random_text(301, 50)} {BENCHMARK_ITEM} {random_text(-1301, 50)}",
    302: f"{random_text(302, 50)} password = made-up-value",
}


def write_input_tables(data_dir, documents, labels, benchmark_items) -> str:
    tables = {
        "documents": (DOCUMENTS_SCHEMA, documents),
        "labels": ({"doc_id": "bigint", "toxic": "int", "quality": "int"}, labels),
        "benchmark": ({"item_id": "bigint", "text": "string"}, benchmark_items),
    }
    for name, (schema, rows) in tables.items():
        write_table(
            data_dir / f"{name}.parquet",
            [dict(zip(schema, row)) for row in rows],
            schema,
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list]:
    """Return the input rows and each stage's output rows, keyed by stage name."""
    typical_rows = [
        (i, random_text(i, 40) + " zorbag grumbz" * (i in TOXIC_IDS))
        for i in range(100, 300)
    ]
    rows = [
        (
            doc_id,
            text,
            None,
            f"s{doc_id % 9}" if doc_id else None,
            len(text) if text else None,
        )
        for doc_id, text in (
            *make_edge_case_rows(),
            *typical_rows,
            *INJECTED_TEXTS.items(),
        )
    ]
    labels = [(i, int(i in TOXIC_IDS)) for i in range(100, 260)]
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("corpus"), rows, labels, [(1, BENCHMARK_ITEM)]
    )
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    results = {"input": docs_df.collect()}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        results[name] = docs_df.collect()
    return results


def dropped_ids(before: list, after: list) -> list:
    dropped_rows = list(before)
    for row in after:
        dropped_rows.remove(row)
    return sorted(row.doc_id for row in dropped_rows)


def test_each_filter_drops_only_expected_documents(stages):
    assert dropped_ids(stages["input"], stages["toxicity"]) == list(TOXIC_IDS)
    assert dropped_ids(stages["toxicity"], stages["near_duplicates"]) == [1, 2, 50, 300]
    assert dropped_ids(stages["near_duplicates"], stages["decontamination"]) == [301]


def test_secret_is_redacted(stages):
    [redacted_row] = set(stages["secrets"]) - set(stages["decontamination"])
    assert redacted_row.text == INJECTED_TEXTS[302].replace(
        "made-up-value", "[REDACTED]"
    )
    assert redacted_row.n_chars == len(redacted_row.text)
    assert len(stages["secrets"]) == len(stages["decontamination"])


def test_every_remaining_row_is_packed(stages):
    packed_ids = [row[:1] for row in stages["packing"] if row.token_start == 0]
    assert sort_rows(packed_ids) == sort_rows(row[:1] for row in stages["secrets"])


@pytest.mark.parametrize("named", [None, 1 << 26])
def test_arrow_batch_size_uses_default_unless_configured(spark, named):
    session = new_session(spark)
    if named:
        session.conf.set(corpus_pipeline.ARROW_BATCH_BYTES_KEY, named)
    corpus_pipeline.redact_secrets(session, session.sql("SELECT 'words' AS text"), "")
    batch_bytes = session.conf.get(corpus_pipeline.ARROW_BATCH_BYTES_KEY)
    assert int(batch_bytes) == (named or corpus_pipeline.BATCH_BYTES)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_input_tables(tmp_path, [], [], []))
    assert packed_df.isEmpty() and "bin_id" in packed_df.columns
