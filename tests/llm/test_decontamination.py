"""Test benchmark decontamination against a brute-force comparison of all windows and items."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feverline.llm import decontamination
from feverline.llm.benchmark_index import BenchmarkIndex, Shingles
from feverline.llm.documents import NormalizedTexts
from tests.building import make_df
from tests.llm.building import (
    make_corpus,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    random_text(1000 + size, size) for size in (5, 14, 30, 30, 45, 70, 90)
]


def compute_shingle_weights(words: list[str]) -> Counter:
    weights = Counter()
    for start in range(len(words) - 4):
        weights[tuple(words[start : start + 5])] += len(
            "".join(words[start : start + 5])
        )
    return weights


def compute_simhash(words: list[str]) -> np.ndarray:
    shingles = Shingles(NormalizedTexts(pa.array([" ".join(words)])), 5)
    bits = (shingles.hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int)
    return shingles.weights @ (2 * bits - 1) > 0


@pytest.fixture(scope="module")
def edited() -> tuple[list[str], dict[tuple, tuple]]:
    """Texts containing edited items, plus each match's Hamming distance and Jaccard similarity."""
    rng = random.Random(0)
    texts = []
    similar_windows = {}
    for doc_id in range(80):
        words = rng.choice(BENCHMARK_ITEMS).split()
        for _ in range(rng.randrange(3)):
            position = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
            words[position : position + rng.randrange(3)] = ["edit"] * rng.randrange(2)
        words = (
            random_text(doc_id, rng.choice([0, 20])).split()
            + words
            + ["tail"] * rng.choice([0, 9])
        )
        texts.append(" ".join(words))
        for item_id, item_words in enumerate(map(str.split, BENCHMARK_ITEMS)):
            for word_offset in range(max(len(words) - len(item_words), 0) + 1):
                window = words[word_offset : word_offset + len(item_words)]
                window_weights = compute_shingle_weights(window)
                item_weights = compute_shingle_weights(item_words)
                if (
                    similarity := (window_weights & item_weights).total()
                    / (window_weights | item_weights).total()
                ) >= 0.8:
                    distance = (
                        compute_simhash(window) != compute_simhash(item_words)
                    ).sum()
                    char_offset = len("".join(words[:word_offset])) + word_offset
                    similar_windows[doc_id, item_id, char_offset] = distance, similarity
    return texts, similar_windows


@pytest.mark.parametrize("radius", [0, 4, 9, 15])
def test_search_matches_brute_force_within_hamming_radius(edited, radius):
    texts, similar_windows = edited
    batches = BenchmarkIndex(pa.array(BENCHMARK_ITEMS), 5, radius, 0.8).search(
        NormalizedTexts(pa.array(texts))
    )
    matches = {
        (row["text"], row["item"], row["start"]): (row["distance"], row["similarity"])
        for batch in batches
        for row in batch.to_pylist()
    }
    assert matches == {
        key: pytest.approx(pair)
        for key, pair in similar_windows.items()
        if pair[0] <= radius
    }
    assert radius < 15 or len(matches) >= 0.97 * len(similar_windows) > 100


@pytest.mark.parametrize("block_bytes", [700, 1 << 22])
def test_detects_and_drops_contaminated_documents_for_any_block_size(
    crowded, block_bytes
):
    items = [
        *enumerate(BENCHMARK_ITEMS[:3]),
        (2, BENCHMARK_ITEMS[2]),
        (None, BENCHMARK_ITEMS[5]),
        (7, "x-ray b12"),
        (8, None),
    ]
    reformatted_item = (
        BENCHMARK_ITEMS[2].title().replace("Ss", "ß").replace(" ", "!!\n")
    )
    contaminated_rows = [
        (60, f"🙂 «{reformatted_item}» and {BENCHMARK_ITEMS[2]}"),
        (61, f"{random_text(8, 50_000)} {BENCHMARK_ITEMS[5]} X RAY, b12"),
        (None, BENCHMARK_ITEMS[1]),
    ]
    clean_rows = [
        *make_edge_case_rows(),
        (62, BENCHMARK_ITEMS[5][:200]),
        (63, BENCHMARK_ITEMS[5][200:]),
        (64, "x ray"),
    ]
    docs = make_documents(
        crowded, [*clean_rows, *contaminated_rows, contaminated_rows[0]]
    )
    overlaps = decontamination.find_overlaps(
        docs, make_df(crowded, BENCHMARK_SCHEMA, items), block_bytes=block_bytes
    )
    report = {
        r.doc_id: r
        for r in decontamination.contamination_report(docs, overlaps).collect()
    }
    assert report.keys() == {doc_id for doc_id, _ in clean_rows + contaminated_rows}
    assert {k: r.n_items for k, r in report.items() if r.contaminated} == {
        60: 1,
        61: 2,
        None: 1,
    }
    assert report[60][3:] == (2, 3, 3 + len(reformatted_item), 0, 1.0)
    clean_df = decontamination.drop_contaminated(docs, overlaps)
    assert sort_rows(clean_df.collect()) == sort_rows(
        make_documents(crowded, clean_rows).collect()
    )


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, []), (["", "?"], ["", "?"])],
)
def test_finds_no_overlaps_for_empty_or_punctuation_only_input(spark, texts, items):
    benchmark = make_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    assert decontamination.find_overlaps(make_corpus(spark, texts), benchmark).isEmpty()
