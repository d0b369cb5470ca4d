"""Tests for the toxicity classifier, using made-up words in place of real insults."""

from __future__ import annotations

import pytest

from feverline.llm.toxicity import ToxicityModel, train_toxicity
from tests.building import collect_column, make_df
from tests.llm.building import (
    make_corpus,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
)

INSULTS = ("zorbag", "fwixler", "grumbz")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def text_of(number: int) -> str:
    insult = INSULTS[number % 3] if number % 4 == 0 else ""
    return f"{random_text(number, 20)} {insult} {random_text(-number, 20)} {insult}"


@pytest.fixture(scope="module")
def model(spark):
    invalid_labels = [(None, 1), (1, None), (2, 1), (5000, 1)]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] * 2 + invalid_labels
    return train_toxicity(
        make_corpus(spark, map(text_of, range(400))),
        make_df(spark, LABELS_SCHEMA, labels),
    )


def test_classifies_held_out_texts_correctly(spark, model):
    scored_df = model.score(make_corpus(spark, map(text_of, range(400, 600))))
    assert collect_column(scored_df, "predicted", "doc_id") == [1, 0, 0, 0] * 50


def test_character_features_detect_unseen_spellings(spark, model):
    texts = [
        f"{random_text(1, 30)} {words}"
        for words in ("ZORBAGS!! zorbagging", "unfwixlerly-Grumbzy")
    ]
    assert collect_column(
        model.score(make_corpus(spark, texts)), "predicted", "doc_id"
    ) == [1, 1]


def test_toxic_near_duplicates_do_not_dominate_feature_selection(spark):
    near_duplicates = [
        f"{random_text(7, 900).translate(str.maketrans('aeo', 'qyj'))} {i}"
        for i in range(200)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(i, int(i % 4 == 0 or i >= 400)) for i in range(600)]
    )
    corpus_df = make_corpus(spark, [*map(text_of, range(400)), *near_duplicates])
    scored_df = train_toxicity(corpus_df, labels_df, max_features=100).score(
        corpus_df.filter("doc_id < 400")
    )
    assert collect_column(scored_df, "predicted", "doc_id") == [1, 0, 0, 0] * 100


def test_benign_padding_does_not_mask_insults(spark):
    benign_phrase = "many cheerful thanks "
    texts = [f"{text_of(i)} {benign_phrase if i % 4 else ''}" for i in range(200)]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(i, int(i % 4 == 0)) for i in range(200)]
    )
    model = train_toxicity(make_corpus(spark, texts), labels_df)
    padded_df = make_corpus(
        spark, [f"{text_of(i)} {benign_phrase * 8}" for i in range(400, 412)]
    )
    assert (
        collect_column(model.score(padded_df), "predicted", "doc_id")
        == [1, 0, 0, 0] * 3
    )


def test_word_in_only_two_toxic_texts_does_not_affect_score(spark):
    texts = [f"{text_of(i)} {'quay' if i in (0, 4) else ''}" for i in range(400)]
    labels = [(i, int(i % 4 == 0)) for i in range(400) if i % 4 or i < 200]
    model = train_toxicity(
        make_corpus(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert (
        len(
            {
                row.score
                for row in model.score(make_corpus(spark, ["", "quay " * 50])).collect()
            }
        )
        == 1
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    corpus_df = make_corpus(spark, map(text_of, range(8)))
    model.save(spark, str(tmp_path))
    loaded_model = ToxicityModel.load(spark, str(tmp_path))
    assert sorted(loaded_model.score(corpus_df).collect()) == sorted(
        model.score(corpus_df).collect()
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    documents_df = make_documents(spark, make_edge_case_rows())
    scores = model.score(documents_df).collect()
    assert sort_rows(row[:1] for row in scores) == sort_rows(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score < 0.5 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (0, 1)}) == 1
    with_toxic_df = documents_df.union(
        make_documents(spark, [(None, text_of(0)), (50, text_of(4))])
    )
    assert sort_rows(model.drop_toxic(with_toxic_df).collect()) == sort_rows(
        documents_df.collect()
    )
    assert model.score(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("labels", "bound", "scores"),
    [
        ([], 9, [0]),
        ([0, 0], 9, [0]),
        ([1], 9, [1]),
        ([0, 0, 0, 1], 9, [0.25]),
        ([0, 1], 1, [0, 1]),
    ],
)
def test_score_falls_back_to_sample_prior_without_informative_features(
    spark, labels, bound, scores
):
    corpus_df = make_corpus(spark, [None, "other", "same", "same"])
    model = train_toxicity(
        corpus_df,
        make_df(spark, LABELS_SCHEMA, enumerate(labels)),
        max_training_rows=bound,
    )
    [score] = {row.score for row in model.score(corpus_df).collect()}
    assert round(score, 9) in scores
