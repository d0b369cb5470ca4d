"""Tests for BWT merging and substring deduplication against brute-force references."""

from __future__ import annotations

import os
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feverline.llm import bwt
from feverline.llm.repeats import remove_repeats
from tests.building import new_session
from tests.llm.building import (
    make_corpus,
    make_documents,
    first_text_by_id,
    make_edge_case_rows,
    random_text,
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=60), min_size=1, max_size=4
    ),
    st.integers(1, 70),
    st.sampled_from([1, 3, None]),
)
def test_merge_shards_returns_suffix_and_lcp_arrays(shards, depth, stride):
    prefixes = [(s * (depth + 1))[i : i + depth] for s in shards for i in range(len(s))]
    transforms = [bwt.transform(np.array(shard, np.uint16), depth) for shard in shards]
    suffix_array, lcp = bwt.merge_shards(transforms, depth, stride)
    assert sorted(suffix_array) == list(range(len(prefixes)))
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)
    exact_lcp = np.array(
        [0, *(len(os.path.commonprefix(p)) for p in pairwise(sorted(prefixes)))]
    )
    assert ((lcp == depth) == (exact_lcp == depth)).all()
    assert (lcp == exact_lcp).all() if stride == 1 else (lcp <= exact_lcp).all()


def brute_force(rows, window: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in first_text_by_id(rows).items():
        content = text.encode()
        repeat_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                repeat_mask[start : start + window] = b"x" * window
            seen.add(content[start : start + window])
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        result.append(
            (
                doc_id,
                len(content),
                spans,
                bytes(b for b, m in zip(content, repeat_mask) if not m),
            )
        )
    return result


def make_repetitive_rows() -> list[tuple]:
    """Build edge cases, frequent passages and lines, near-duplicates, periodic and two-letter texts."""
    rng = random.Random(0)
    passage = random_text(10, 60)
    long_text = random_text(1, 60_000)
    texts = [
        f"{random_text(100 + i, 9)} {passage[: rng.choice([60, 500])]} {i}"
        for i in range(150)
    ]
    for _ in range(30):
        words = random_text(11, 300).split()
        words[rng.randrange(300)] = "édit"
        texts.append(" ".join(words))
    texts += [
        "ab " * 4000,
        "é" * 51,
        "".join(rng.choices("ab", [20, 1], k=5000)),
        long_text[99:],
    ]
    texts += [ascii(random_text(12, 40))[:size] for size in (99, 100, 101)] * 2
    return [
        *make_edge_case_rows(),
        *zip(rng.sample(range(100, 9999), len(texts)), texts),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"sample_share": 1.0},
        {"sample_share": 0.2, "home_bytes": 3000, "shard_bytes": 500},
        {"min_bytes": 20, "sample_share": 0.5},
    ],
    ids=str,
)
def test_remove_repeats_matches_brute_force_for_any_partitioning(spark, options):
    session = new_session(spark)
    rows = make_repetitive_rows()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    result = remove_repeats(make_documents(session, rows), **options).collect()
    assert sorted(map(tuple, result)) == brute_force(
        rows, options.get("min_bytes", 100)
    )


@pytest.mark.parametrize(
    ("window", "texts", "kept"),
    [
        (3, ["ab", "c", "abc", "xabcx"], ["ab", "c", "abc", "xx"]),
        (3, ["aaaaaa"], ["a"]),
        (3, ["abc", "abcd", "bcd"], ["abc", "d", ""]),
        (1, ["banana", "band"], ["ban", "d"]),
        (3, [], []),
    ],
)
def test_remove_repeats_returns_expected_text(spark, window, texts, kept):
    result = sorted(remove_repeats(make_corpus(spark, texts), window).collect())
    assert [row.kept.decode() for row in result] == kept
