"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from feverline.llm import simhash
from feverline.llm.hamming import segment_balls
from tests.building import make_df
from tests.llm.building import (
    make_corpus,
    make_documents,
    sort_rows,
    ascii_lower,
    make_edge_case_rows,
    random_text,
    split_words,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint_of(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def brute_force_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_duplicate_pairs(fingerprints, radius: int):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


@given(st.sets(st.integers(0, 63), max_size=9), st.integers(3, 12))
def test_segment_hamming_balls_cover_all_differences_within_radius(
    flipped_bits, segments
):
    difference = sum(1 << bit for bit in flipped_bits)
    hamming_balls = segment_balls(len(flipped_bits), segments)
    assert any(difference & mask in ball for mask, ball in hamming_balls.items())


@pytest.mark.parametrize(
    ("radius", "segments", "bucket_rows"),
    [(0, None, 4096), (2, None, 4096), (2, None, 24), (3, 4, 100), (5, None, 4096)],
)
def test_connected_components_match_brute_force(crowded, radius, segments, bucket_rows):
    rng, fingerprints = random.Random(radius), set()
    for mutable_bits in [range(64)] * 20 + [range(32), range(32, 64), range(58, 64)]:
        fingerprint = rng.getrandbits(64)
        for _ in range(10 if len(mutable_bits) == 64 else 150):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(mutable_bits, rng.randint(1, radius + 1))
            )
            fingerprints.add(to_signed_int64(fingerprint))
    fingerprints_df = make_df(
        crowded, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = simhash.link_fingerprints(
        fingerprints_df, radius, segments, bucket_rows
    ).collect()
    assert brute_force_components(fingerprints, edges) == brute_force_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, radius)
    )


def test_fingerprints_match_reference_for_long_texts_gaps_and_words(spark):
    gap, word = " " * 300_000, "W" * 300_000
    texts = [
        random_text(6, 70_000),
        f"a{gap}b",
        f"a{gap}b{gap}c{gap}",
        f"a b c{gap}",
        f"a {word} b c",
    ]
    result = make_corpus(spark, texts).select("doc_id", simhash.fingerprint()).collect()
    assert sort_rows(result) == list(enumerate(map(fingerprint_of, texts)))


@pytest.fixture(scope="module")
def grouped() -> list[tuple]:
    """Return edge cases, duplicates and progressively longer texts, with fingerprints and groups."""
    chain = [(300 - i, random_text(9, 600 + 3 * i)) for i in range(40)]
    duplicates = [
        (400 + i, random_text(2, 40).replace("k", "K").replace(" ", "\n"))
        for i in range(300)
    ]
    rows = [
        (*row, fingerprint_of(row[1]))
        for row in (*make_edge_case_rows(), *chain, *duplicates, (None, "one"))
    ]
    fingerprints = {row[2] for row in rows}
    components = brute_force_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 3
    return [(*row, components[row[2]]) for row in rows]


def get_min_id_in_group(rows: list[tuple], group: frozenset) -> int | None:
    return min((r[0] for r in rows if r[3] == group and r[0] is not None), default=None)


def test_group_id_is_min_doc_id_in_connected_component(crowded, grouped):
    result_df = simhash.near_duplicate_groups(
        make_documents(crowded, [row[:2] for row in grouped])
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (doc_id, fingerprint, get_min_id_in_group(grouped, group))
        for doc_id, _, fingerprint, group in grouped
    )


def test_deduplication_keeps_one_row_per_group(crowded, grouped):
    docs_df = make_documents(crowded, [row[:2] for row in grouped])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    expected = {
        g: (doc_id, text)
        for doc_id, text, _, g in grouped
        if doc_id == get_min_id_in_group(grouped, g)
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        expected.values()
    )


def test_empty_input_has_no_groups(spark):
    assert simhash.near_duplicate_groups(make_corpus(spark, [])).isEmpty()
