"""Tests for encoding, per-section token counts and the token store against the tokenizers library."""

from __future__ import annotations

import os
import random
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feverline.errors import SettingError, UnsafeOutputError
from feverline.llm import perfect_hash, token_counts, token_store
from feverline.llm.token_files import TokenFiles
from feverline.llm.tokenizing import Encoder, read_tokenizer, token_count
from tests.building import make_df
from tests.llm.building import (
    make_corpus,
    make_documents,
    first_text_by_id,
    sort_rows,
    make_edge_case_rows,
    random_text,
)

WHITESPACE_CHARS = (
    " \n\t\x1c\x85\xa0\N{OGHAM SPACE MARK}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
)
FRAGMENTS = [*WHITESPACE_CHARS, *"ab Z9.'!é漢🙂", "'s", "'ll", "<|endoftext|>"]
SECTIONS_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, length: int>>"
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k"))


@pytest.fixture(scope="module", params=["byte_bpe_50k", "word_bpe_49k"])
def pair(request) -> tuple[Encoder, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return Encoder(read_tokenizer(path), memory_bytes=300), Tokenizer.from_file(path)


class TestEncoder:
    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
        )
    )
    def test_ids_and_spans_match_full_text_encoding(self, pair, texts):
        encoder, tokenizer = pair
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        starts, ends, _ = encoder.spans(pa.array(texts, pa.string()))
        char_offsets = accumulate(map(len, texts), initial=0)
        for text, char_offset, (low, high) in zip(
            texts, char_offsets, pairwise(offsets)
        ):
            expected = tokenizer.encode(text, add_special_tokens=False)
            assert ids[low:high].tolist() == expected.ids
            assert (
                list(zip(starts[low:high] - char_offset, ends[low:high] - char_offset))
                == expected.offsets
            )

    def test_token_count_handles_edge_case_rows(self, spark, library):
        counts_df = make_documents(spark, make_edge_case_rows()).select(
            "doc_id", token_count()
        )
        expected = [
            (doc_id, len(library.encode(text or "")))
            for doc_id, text in make_edge_case_rows()
        ]
        assert sort_rows(counts_df.collect()) == sort_rows(expected)

    def test_unset_tokenizer_dir_raises_setting_error(self, monkeypatch):
        monkeypatch.delenv("TOKENIZER_DIR")
        with pytest.raises(SettingError, match="TOKENIZER_DIR"):
            read_tokenizer()


class TestAttribution:
    @pytest.mark.parametrize("rule", token_counts.RULES)
    def test_each_rule_matches_per_token_reference(self, spark, library, rule):
        rng = random.Random(0)
        rows = [
            (
                i,
                f"🙂 {random_text(i, 9)}",
                [("part", rng.randrange(12)) for _ in range(rng.randrange(20))],
            )
            for i in range(60)
        ]
        result_df = token_counts.attribute_tokens(
            spark.createDataFrame(rows, SECTIONS_SCHEMA), "parts", rule
        )
        for (_, text, parts), row in zip(
            rows, sorted(result_df.collect()), strict=True
        ):
            boundaries = [
                min(e, len(text)) for e in accumulate((n for _, n in parts), initial=0)
            ]
            totals, sections_per_token = [0.0] * len(parts), []
            for start, end in library.encode(text).offsets:
                overlaps = (
                    min(end, high) - max(start, low)
                    for low, high in pairwise(boundaries)
                )
                weights = {
                    i: overlap for i, overlap in enumerate(overlaps) if overlap > 0
                }
                sections_per_token.append(len(weights))
                if weights and rule != "proportional":
                    largest = max(weights, key=weights.get)
                    weights = {
                        {"first": min(weights), "last": max(weights)}.get(
                            rule, largest
                        ): 1
                    }
                for i, weight in weights.items():
                    totals[i] += weight / sum(weights.values())
            assert row[1:4] == (
                len(sections_per_token),
                sum(n > 1 for n in sections_per_token),
                sections_per_token.count(0),
            )
            assert [(s.start, s.end) for s in row.sections] == list(
                pairwise(boundaries)
            )
            assert [section.tokens for section in row.sections] == pytest.approx(totals)

    def test_field_tokens_are_counted_in_concatenated_text(self, spark):
        df = make_df(
            spark,
            "doc_id bigint, title string, body string",
            [(1, "Hello", "big world")],
        )
        text, sections = token_counts.join_fields(
            {"title": "title", "body": "body"}, " "
        )
        row = token_counts.attribute_tokens(df, sections, text=text).first()
        assert (row.n_tokens, row.n_crossing) == (3, 1)
        assert row.sections == [
            ("title", 0, 5, 1),
            ("separator", 5, 6, 0),
            ("body", 6, 15, 2),
        ]

    def test_sentences_cover_all_tokens_in_edge_case_rows(self, spark, library):
        rows = [*make_edge_case_rows(), (90, "One. Two!  Three\nfour")]
        result_df = token_counts.attribute_tokens(
            make_documents(spark, rows), token_counts.sentences()
        )
        counts = [
            (*r[:2], sum(s.tokens for s in r.sections)) for r in result_df.collect()
        ]
        assert sort_rows(counts) == sort_rows(
            (doc_id, *[len(library.encode(text or ""))] * 2) for doc_id, text in rows
        )
        assert [s.end for s in result_df.filter("doc_id = 90").first().sections] == [
            5,
            11,
            17,
            21,
        ]
        assert token_counts.attribute_tokens(
            make_corpus(spark, []), token_counts.sentences()
        ).isEmpty()

    def test_null_sections_have_no_tokens(self, spark):
        rows = [(1, "a b", None), (2, "a b", [None, (None, None), ("x", -4), ("y", 1)])]
        result_df = token_counts.attribute_tokens(
            spark.createDataFrame(rows, SECTIONS_SCHEMA), "parts"
        )
        first, second = sorted(result_df.collect())
        assert (first.n_unattributed, first.sections) == (2, [])
        assert [section.tokens for section in second.sections] == [0, 0, 0, 1]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 50_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size) * 1024 - 99
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.compute_buckets(keys, size)]
    assert sorted(perfect_hash.compute_slots(keys, pilots, size)) == list(range(size))


STORED_ROWS = (
    *make_edge_case_rows(),
    *[(7 * i + 100, random_text(i, i % 30)) for i in range(200)],
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("store") / "my tokens")
    documents_df = make_documents(spark, STORED_ROWS)
    token_store.write_token_store(
        documents_df, store_dir, shard_documents=20, index_keys=50
    )
    return store_dir


@pytest.fixture(scope="module")
def expected(library) -> dict[int, list[int]]:
    return {
        doc_id: [*library.encode(text).ids, 0]
        for doc_id, text in first_text_by_id(STORED_ROWS).items()
    }


class TestStore:
    def test_shards_contain_raw_token_ids_in_order(self, folder, expected):
        shards = sorted(Path(folder, "tokens").iterdir())
        stored_ids = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
        assert len(shards) > 5 and stored_ids.tolist() == [
            i for ids in expected.values() for i in ids
        ]

    def test_index_lookup_returns_every_document(self, spark, folder, expected):
        fetched_df = token_store.fetch_documents(
            token_store.read_stored_keys(spark, folder), folder
        )
        starts = accumulate(map(len, expected.values()), initial=0)
        actual = [
            (*row[:3], np.frombuffer(row.ids, "<u4").tolist())
            for row in fetched_df.collect()
        ]
        assert sorted(actual) == [
            (doc_id, start, len(ids), ids)
            for (doc_id, ids), start in zip(expected.items(), starts)
        ]

    def test_fingerprints_reject_unknown_keys(self, spark, folder, expected):
        store = TokenFiles.open(folder)
        for key in (-(2**63), *range(-20, 300)):
            ids = store.get(key)
            assert (None if ids is None else ids.tolist()) == expected.get(key)
        keys_df = make_df(spark, "doc_id bigint", [(3,), (3,), (None,), (101,)])
        assert [
            row.doc_id for row in token_store.fetch_documents(keys_df, folder).collect()
        ] == [3, 3]

    def test_write_rejects_existing_store(self, spark, folder):
        with pytest.raises(UnsafeOutputError):
            token_store.write_token_store(make_corpus(spark, ["x"]), folder)

    def test_empty_input_writes_empty_store(self, spark, tmp_path):
        assert (
            token_store.write_token_store(make_corpus(spark, []), str(tmp_path)).get(1)
            is None
        )
        assert token_store.fetch_documents(
            make_corpus(spark, ["x"]), str(tmp_path)
        ).isEmpty()

    def test_large_token_ids_use_four_bytes(self, spark, tmp_path):
        store = token_store.write_token_store(
            make_corpus(spark, ["a"]), str(tmp_path), end_id=70_000
        )
        assert store.get(0).tolist() == [64, 70_000]

    def test_interrupted_write_does_not_create_or_corrupt_shards(self, tmp_path):
        store = TokenFiles(str(tmp_path), "<u2")
        with store.writing_shard(0) as file:
            file.write(b"\x07\x00")
        for shard in (0, 1):
            with pytest.raises(InterruptedError), store.writing_shard(shard) as file:
                file.write(b"\x09")
                raise InterruptedError
        assert [path.read_bytes() for path in tmp_path.glob("tokens/*.ids")] == [
            b"\x07\x00"
        ]
