"""Tests for corpus queries on realistic documents, using Python references and held-out labels."""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from feverline.llm.__main__ import main
from feverline.llm.queries import QUERIES
from feverline.llm.tokenizing import read_tokenizer
from feverline.primitives.concurrency import run_concurrently
from tests.llm.test_quality import COUNT_COLUMNS, counts_of
from tests.llm.test_repeats import brute_force
from tests.llm.test_simhash import (
    find_near_duplicate_pairs,
    fingerprint_of,
    brute_force_components,
)
from tests.test_recovery import losing_shuffle_output


def run_all_queries(spark, data_dir: str) -> dict[str, pd.DataFrame]:
    def run_query(name: str) -> pd.DataFrame:
        pdf = QUERIES[name](spark, data_dir).toArrow().to_pandas()
        return pdf.sort_values(list(pdf.columns[:4])).set_index("doc_id")

    return dict(
        zip(
            QUERIES,
            run_concurrently(spark, *[partial(run_query, name) for name in QUERIES]),
        )
    )


@pytest.fixture(scope="module")
def results(spark, medium_dir) -> dict[str, pd.DataFrame]:
    return run_all_queries(spark, medium_dir)


@pytest.fixture(scope="module")
def texts(medium_dir) -> pd.Series:
    return (
        pd.read_parquet(f"{medium_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
        .text
    )


@pytest.fixture(scope="module")
def labels(medium_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{medium_dir}/labels.parquet").set_index("doc_id")


def rows(pdf: pd.DataFrame, *columns: str) -> list[tuple]:
    return list(pdf[list(columns or pdf.columns)].itertuples(index=False, name=None))


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_language_model_beats_unigram_baseline_on_held_out_texts(results, texts):
    scores = results["language_model_scores"]
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts.index
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.n_known == scores.n_tokens)[~scores.held_out].all()
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.95


def test_toxicity_accuracy_and_recall_on_held_out_labels(results, texts, labels):
    scores = results["toxicity_scores"]
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in texts.index
    ]
    eval_set = scores[scores.held_out].join(labels, how="inner")
    assert (eval_set.predicted == eval_set.toxic).mean() > 0.95
    assert eval_set.predicted[eval_set.toxic == 1].mean() > 0.6


def test_quality_rules_reject_low_quality_and_keep_high_quality_documents(
    results, texts, labels
):
    quality_results = results["quality_verdicts"]
    assert rows(quality_results, *COUNT_COLUMNS) == list(map(counts_of, texts))
    keep_rates = (
        quality_results[~quality_results.base_failed]
        .join(labels)
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.5


def test_secret_spans_and_hashes_match_reference(results, texts):
    def format_expected_spans(text: str) -> str:
        keyword_pattern = r"(?ia)(password|passwd|secret|token|api_?key)"
        patterns = {
            "assign": (
                keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
                2,
                6,
            ),
            "access": ("AKIA[A-Z0-9]+", 0, 20),
            "hex": ("[0-9a-f]+", 0, 24),
        }
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in patterns.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        return ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda s: s[1])
        )

    assert results["secret_findings"].n_assign.sum() > 5
    assert rows(results["secret_findings"]) == [
        (
            *map(spans_str.count, ("assign", "access", "hex")),
            sha256(spans_str.encode()),
            spans_str,
        )
        for spans_str in map(format_expected_spans, texts)
    ]


def test_stored_counted_and_packed_tokens_match_reference_tokenizer(results, texts):
    encodings = Tokenizer.from_str(read_tokenizer()).encode_batch(list(texts))
    token_ids = [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]
    token_counts = list(map(len, token_ids))
    expected = zip(
        accumulate(token_counts, initial=0), token_counts, map(zlib.crc32, token_ids)
    )
    assert rows(results["stored_token_ids"]) == list(expected)
    assert list(results["sentence_token_counts"].n_tokens + 1) == token_counts
    packed = results["packed_sequences"]
    assert list(packed.groupby("doc_id").n_tokens.sum()) == token_counts
    assert not any(
        packed.duplicated(["bin_id", column]).any() for column in ("source", "cluster")
    )
    assert sum(token_counts) > 0.98 * 2048 * packed.bin_id.nunique()


def test_simhash_groups_match_brute_force(results, texts):
    fingerprints = texts.map(fingerprint_of)
    components = brute_force_components(
        set(fingerprints), find_near_duplicate_pairs(set(fingerprints), 2)
    )
    assert rows(results["simhash_groups"]) == [
        (
            f"{fingerprint % 2**64:016x}",
            texts.index[fingerprints.isin(components[fingerprint])].min(),
        )
        for fingerprint in fingerprints
    ]


def test_contamination_counts_match_benchmark_substring_search(
    results, texts, medium_dir
):
    items = pd.read_parquet(f"{medium_dir}/benchmark.parquet").text.str.upper()
    match_counts = [sum(item in text for item in items) for text in texts.str.upper()]
    assert (
        list(results["benchmark_contamination"].n_items) == match_counts
        and sum(match_counts) > 10
    )


def test_repeats_match_brute_force(results, texts):
    assert rows(results["repeated_bytes"]) == [
        (size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for _, size, spans, deduplicated in brute_force(texts.items(), 100)
    ]


def test_queries_recover_from_lost_shuffle_output(crowded, medium_dir, results):
    with losing_shuffle_output(crowded):
        rerun_results = run_all_queries(crowded, medium_dir)
    for name, expected in results.items():
        pd.testing.assert_frame_equal(
            rerun_results[name], expected, atol=0.01, obj=name
        )


@pytest.mark.usefixtures("spark")
def test_cli_writes_query_output(medium_dir, texts, tmp_path, capsys):
    assert (
        main(["secret_findings", "--data", medium_dir, "--output", str(tmp_path)]) == 0
    )
    assert len(pd.read_parquet(tmp_path)) == len(texts)
    assert (
        main(["secret_findings", "--data", str(tmp_path), "--output", f"{tmp_path}/x"])
        == 1
    )
    assert "no input at" in capsys.readouterr().err
