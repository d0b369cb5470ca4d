"""Tests for the language model: exact counts, normalised probabilities and held-out performance."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from feverline.errors import UnsafeOutputError
from feverline.llm import maxent
from feverline.llm.language_model import LanguageModel, train_language_model
from feverline.primitives import joins
from tests.llm.building import (
    make_corpus,
    make_documents,
    sort_rows,
    ascii_lower,
    make_edge_case_rows,
    random_text,
    split_words,
)


def tokenise_text(text: str | None) -> list[str | None]:
    return [*split_words(ascii_lower(text)), None]


@pytest.mark.parametrize("frequent_tokens", [0, 20, 10**6])
def test_base_scores_match_reference_for_any_frequent_token_limit(
    crowded, frequent_tokens
):
    train_rows = make_edge_case_rows()
    eval_rows = [*train_rows, (99, "never SEEN " + random_text(7, 30))]
    counts = Counter(token for _, text in train_rows for token in tokenise_text(text))
    denominator = counts.total() + len(counts) + 1

    model = train_language_model(
        make_documents(crowded, train_rows), frequent_tokens=frequent_tokens
    )
    result = model.score(make_documents(crowded, eval_rows)).collect()
    assert (model.total_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert model.frequent.num_rows <= frequent_tokens
    expected = [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 1) / denominator) for c in freqs),
        )
        for doc_id, text in eval_rows
        for freqs in [[counts[token] for token in tokenise_text(text)]]
    ]
    assert sort_rows(row[:4] for row in result) == [
        (*row[:3], pytest.approx(row[3], rel=1e-9)) for row in sort_rows(expected)
    ]
    assert all(-math.inf < row.score < 0 for row in result)


def test_rare_tokens_use_hash_join_unless_counts_exceed_size_limit(
    crowded, monkeypatch
):
    def get_executed_plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    corpus_df = make_corpus(crowded, [random_text(seed, 200) for seed in range(4)])
    model = train_language_model(corpus_df, frequent_tokens=5)
    hash_join_df = model.score(corpus_df)
    assert "ShuffledHashJoin" in get_executed_plan(
        hash_join_df
    ) and "decimal" not in get_executed_plan(hash_join_df)
    monkeypatch.setattr(joins, "_HASH_TABLE_BYTES", 1)
    merge_join_df = model.score(corpus_df)
    assert "ShuffledHashJoin" not in get_executed_plan(merge_join_df)
    assert sorted(hash_join_df.collect()) == sorted(merge_join_df.collect())


def test_handles_empty_corpus(spark):
    model = train_language_model(make_corpus(spark, []))
    assert model.score(make_corpus(spark, [])).isEmpty()
    row = model.score(make_corpus(spark, ["two words"])).first()
    assert row[:4] == (0, 3, 0, 0.0) and row.score < 0


def test_save_and_load_preserves_scores(spark, tmp_path):
    model = train_language_model(
        make_corpus(spark, [random_text(1, 3000)]), frequent_tokens=100
    )
    model.save(str(tmp_path))
    corpus_df = make_corpus(spark, [random_text(2, 300)])
    loaded = LanguageModel.load(spark, str(tmp_path))
    with pytest.raises(UnsafeOutputError):
        loaded.save(str(tmp_path))
    assert loaded.score(corpus_df).collect() == model.score(corpus_df).collect()


def test_skip_features_learn_non_adjacent_dependencies(spark):
    def make_paired_text(seed: int, aligned: bool = True) -> str:
        rng = random.Random(seed)
        calls = [rng.randrange(10) for _ in range(100)]
        answers = calls if aligned else calls[::-1]
        return " ".join(
            f"call{call} a{rng.randrange(40)} b{rng.randrange(40)} answer{answer}"
            for call, answer in zip(calls, answers)
        )

    model = train_language_model(make_corpus(spark, map(make_paired_text, range(400))))
    matched, mismatched = sorted(
        model.score(
            make_corpus(spark, [make_paired_text(900), make_paired_text(900, False)])
        ).collect()
    )
    assert matched.base_score == pytest.approx(mismatched.base_score)
    assert (
        matched.score > mismatched.score + 50
        and matched.score > matched.base_score + 200
    )


def test_output_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(256, maxent.WIDTH)).astype(np.float32)
    priors = maxent.log_priors(rng.integers(0, 9, maxent.OUTPUTS).astype(float))
    sequences = np.array([[5, 900, 17, output] for output in range(maxent.OUTPUTS)])
    batches = maxent.iter_decision_batches(
        sequences.ravel(), np.full(len(sequences), 4), len(weights)
    )
    log_probs = np.concatenate(
        list(map(maxent.Scorer(weights, priors).log_probabilities, batches))
    )
    assert np.exp(log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)


def test_scores_and_sgd_step_match_reference_softmax_and_gradient():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(64, maxent.WIDTH)).astype(np.float32)
    priors = maxent.log_priors(rng.integers(1, 9, maxent.OUTPUTS).astype(float))
    [batch] = maxent.iter_decision_batches(
        rng.integers(0, maxent.OUTPUTS, 50), np.array([20, 30]), 64
    )

    log_probs, updates = [], np.zeros(weights.shape)
    for node, choice, rows in zip(batch.nodes, batch.choices, batch.rows.T):
        exp_logits = np.exp(priors[node] + weights[rows].sum(axis=0, dtype=float))
        log_probs.append(math.log(exp_logits[choice] / exp_logits.sum()))
        gradient = np.eye(maxent.WIDTH)[choice] - exp_logits / exp_logits.sum()
        for row in rows:
            occurrences = (batch.rows == row).sum()
            updates[row] += gradient / (10 + math.sqrt(occurrences) / 2 + occurrences)

    scores = maxent.Scorer(weights, priors).log_probabilities(batch)
    assert scores == pytest.approx(np.add(log_probs[:50], log_probs[50:]), abs=1e-4)
    trainer = maxent.SGDTrainer(weights, priors, rate=0.1)
    trainer.learn(batch)
    assert trainer.weights == pytest.approx(weights + np.log1p(updates), abs=1e-5)


def test_extreme_weights_give_finite_scores():
    weights = np.tile(np.array([1e4, -1e4], np.float32), (64, maxent.WIDTH // 2))
    [batch] = maxent.iter_decision_batches(np.arange(100), np.array([100]), 64)
    scorer = maxent.Scorer(weights, maxent.log_priors(np.ones(maxent.OUTPUTS)))
    assert np.isfinite(scorer.log_probabilities(batch)).all()


def test_context_does_not_cross_document_boundaries():
    def get_last_feature_rows(outputs: list[int]) -> list:
        [batch] = maxent.iter_decision_batches(
            np.array(outputs), np.array([2, 1]), 1024
        )
        return batch.rows[:, -1].tolist()

    assert get_last_feature_rows([1, 2, 7]) == get_last_feature_rows([3, 4, 7])
