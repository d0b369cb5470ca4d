"""Tests for quality metrics against a Python reference, and for the cutoffs' statistical bound."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from feverline.llm import quality
from tests.building import collect_column, make_df
from tests.llm.building import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counts_of(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    repetitive_texts = [
        " ".join(rng.choices(["a", "b\n"], k=size)) for size in range(5, 90)
    ]
    texts = [
        *repetitive_texts,
        "a " * 8,
        "a " * 9,
        "a " * 50_000,
        "#<x>|\n\n \n#<x>|\n#<x>|\r\n \n",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    metrics_df = quality.measure_quality(
        make_documents(spark, rows).withColumn("lang", lit(None))
    )
    assert sort_rows(
        metrics_df.select("doc_id", *COUNT_COLUMNS).collect()
    ) == sort_rows((doc_id, *counts_of(text)) for doc_id, text in rows)


def test_binomial_cdf_is_exact(spark):
    cases = [(0, 0), (0, 1), (0, 200), (3, 200), (200, 200), (20, 1000), (30, 1000)]
    cdf = quality.binomial_cdf(col("k"), col("n"), 0.025)
    for k, n, probability in (
        make_df(spark, "k bigint, n bigint", cases).select("*", cdf).collect()
    ):
        terms = (math.comb(n, i) * 0.025**i * 0.975 ** (n - i) for i in range(k + 1))
        assert probability == pytest.approx(sum(terms), rel=1e-9)


def make_text_with_symbols(seed: int, n_symbols: int) -> str:
    """Return 40 words totalling 1,000 characters, of which `n_symbols` are symbols."""
    chars = ("#" * n_symbols + random_text(seed, 400).replace(" ", ""))[:1000]
    return " ".join(chars[start::40] for start in range(40))


def run_quality_filter(spark, examples, **options):
    """Return the `kept` flags and cutoffs for (language, symbol count, label) examples."""
    rows = [
        (i, make_text_with_symbols(i, n_symbols), lang)
        for i, (lang, n_symbols, _) in enumerate(examples)
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, lang string", rows)
    )
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(i, label) for i, (*_, label) in enumerate(examples)] * 2
    )
    metrics_df = quality.measure_quality(docs_df)
    cutoffs_df = quality.calibrate_cutoffs(
        metrics_df.union(metrics_df), labels_df, **options
    )
    return (
        collect_column(quality.apply_cutoffs(metrics_df, cutoffs_df), "kept", "doc_id"),
        cutoffs_df.collect(),
    )


def test_cutoffs_are_per_stratum_and_require_enough_labels(crowded):
    labelled = [
        *[("en", 10, 1)] * 250,
        *[("en", 101, 0)] * 5,
        *[(None, 200, 1)] * 250,
        *[(None, 401, 0)] * 5,
        *[("rare", 0, 1)] * 150,
        *[("rare", 400, 0)] * 5,
    ]
    unlabelled = [
        ("en", 55),
        ("en", 56),
        (None, 300),
        (None, 301),
        ("rare", 400),
        ("new", 400),
    ]
    keep_flags, cutoffs = run_quality_filter(
        crowded, [*labelled, *[(*example, None) for example in unlabelled]]
    )
    assert {row[:3] for row in cutoffs} == {
        ("en", "symbols", 0.055),
        (None, "symbols", 0.3),
    }
    assert keep_flags[len(labelled) :] == [True, False, True, False, True, True]


def test_false_rejection_bound_limits_cutoff_when_classes_overlap(spark):
    examples = [
        ("en", n_symbols, label) for n_symbols in range(1, 401) for label in (1, 0, 0)
    ]
    _, [cutoff] = run_quality_filter(spark, examples)
    # For X ~ Binomial(400, 0.025), P(X <= 3) = 0.0097, while P(X <= 4) = 0.028 > 0.1 / 4.
    assert (cutoff.cutoff, cutoff.good, cutoff.good_rejected) == (0.397, 400, 3)
    assert cutoff.p_value == pytest.approx(0.0097, abs=1e-4)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_unlabelled_input_uses_base_checks_without_python_udfs(spark, capsys, rows):
    docs_df = make_documents(spark, rows).withColumn("lang", lit("en"))
    result_df = quality.evaluate_quality(
        docs_df, make_df(spark, LABELS_SCHEMA, [(None, 1), (50, None)])
    )
    assert sort_rows(result_df.select("doc_id", "kept").collect()) == sort_rows(
        (doc_id, not counts_of(text)[-1]) for doc_id, text in rows
    )
    quality.measure_quality(docs_df).explain()
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
