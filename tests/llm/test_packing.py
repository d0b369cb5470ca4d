"""Tests for sequence packing: best-fit bin selection and placing each token exactly once."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from feverline.llm.packing import best_fit, pack_sequences
from tests.building import make_df
from tests.llm.building import sort_rows, with_conflicting_columns

COLUMNS = "doc_id bigint, n_tokens bigint, source string, cluster bigint"
BITS = st.sampled_from([0, 1, 2, 4])


@given(st.lists(st.tuples(st.integers(1, 10), BITS, BITS), min_size=1, max_size=60))
def test_best_fit_selects_fullest_non_conflicting_bin(chunks):
    bins, expected = [], []
    for size, source, cluster in chunks:
        candidates = [
            (-used, bin_id)
            for bin_id, bin_chunks in enumerate([*bins, []])
            if (used := sum(chunk[0] for chunk in bin_chunks)) + size <= 10
            and not any(source & chunk[1] or cluster & chunk[2] for chunk in bin_chunks)
        ]
        neg_used, bin_id = min(candidates)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -neg_used))
    assert list(zip(*best_fit(*zip(*chunks), 10))) == expected


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return rows with source and cluster skew, nulls, duplicates and multi-sequence documents."""
    rng = random.Random(0)
    sources = ["hot"] * 5 + [None, *"abcdefghi"]
    typical_rows = [
        (i, rng.randint(1, 130), rng.choice(sources), rng.choice([-1, i, None]))
        for i in range(900)
    ]
    edge_cases = [
        (None, 5, None, None),
        (1, 0, "a", 1),
        (2, None, "a", 1),
        (950, 10_001, "a", 7),
    ]
    return [*typical_rows, *edge_cases, *[(951, 30, "b", None)] * 40]


def can_share_a_bin(chunks: list) -> bool:
    keys = [
        key
        for chunk in chunks
        for key in (chunk.source, chunk.cluster)
        if key is not None
    ]
    return sum(chunk.n_tokens for chunk in chunks) <= 100 and len(keys) == len(
        set(keys)
    )


def test_bins_are_valid_unmergeable_and_independent_of_partitioning(
    spark, crowded, rows
):
    def pack(df):
        return pack_sequences(
            with_conflicting_columns(df), capacity=100, pool_pieces=300
        ).collect()

    chunks = pack(make_df(crowded, COLUMNS, rows).repartition(5))
    assert sort_rows(chunks) == sort_rows(pack(make_df(spark, COLUMNS, rows[::-1])))
    assert Counter((c.doc_id, c.token_start, c.n_tokens) for c in chunks) == Counter(
        (doc_id, start, min(100, size - start))
        for doc_id, size, _, _ in rows
        for start in range(0, size or 0, 100)
    )
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        bins[chunk.bin_id].append(chunk)
    for bin_chunks in bins.values():
        *offsets, _ = accumulate((chunk.n_tokens for chunk in bin_chunks), initial=0)
        assert offsets == [chunk.offset for chunk in bin_chunks] and can_share_a_bin(
            bin_chunks
        )
    same_pool_pairs = [(a, b) for a, b in combinations(bins, 2) if a // 300 == b // 300]
    assert not any(can_share_a_bin(bins[a] + bins[b]) for a, b in same_pool_pairs)


def test_null_keys_never_conflict_and_empty_input_has_no_bins(spark):
    null_keys_df = make_df(spark, COLUMNS, [(None, 5, None, None)] * 3)
    packed_df = pack_sequences(null_keys_df.withColumn("cluster", lit(None)), 15)
    assert sorted(packed_df.select("bin_id", "offset").collect()) == [
        (0, 0),
        (0, 5),
        (0, 10),
    ]
    assert pack_sequences(make_df(spark, COLUMNS, [])).isEmpty()
