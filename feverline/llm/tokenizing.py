"""Tokenize whole texts with the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feverline.errors import SettingError
from feverline.functions import ColumnOrName
from feverline.llm.arrays import expand_ranges, lengths_to_offsets
from feverline.llm.documents import binary_array, map_texts, raw_bytes

FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"
ENCODING_BYTES = 1 << 21
_PIECES_PER_CALL = 1000


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default from `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
    if not path and FOLDER_VARIABLE not in os.environ:
        raise SettingError(
            f"name a tokenizer file, or set {FOLDER_VARIABLE} to their folder"
        )
    return Path(path or Path(os.environ[FOLDER_VARIABLE], DEFAULT_FILE)).read_text(
        "utf-8"
    )


def share_encoder(path: str | None = None) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return an encoder getter. Only the driver needs the file.

    Python workers reuse broadcast values across tasks, so the encoder and its cache are reused too.
    """
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"definition": read_tokenizer(path)}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def token_count(
    text: ColumnOrName = "text", tokenizer_path: str | None = None
) -> Column:
    """Return the number of tokens in a text, or 0 if it is null or empty."""
    get_encoder = share_encoder(tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(get_encoder().encode(texts)[1]))

    return map_texts(count_tokens, "bigint", text, ENCODING_BYTES)


class Encoder:
    """Produces the same ids and spans as `tokenizers`, with padding and truncation disabled.

    No special tokens are added. A plain byte-level tokenizer never merges across certain
    boundaries, such as the end of a word. Texts are split there and each piece is tokenized only on
    a cache miss, which is several times faster. The cache holds about `memory_bytes` of pieces.
    Other tokenizers encode whole texts without caching.
    """

    def __init__(self, definition: str, memory_bytes: int = 1 << 24) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._added = self._tokenizer.get_added_tokens_decoder()
        self._widths = self._byte_widths() if self._is_plain_byte_level() else None
        self._memory_bytes = memory_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = np.empty(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets into them. Texts must be non-null."""
        if self._widths is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), False, False
            )
            return _all_ids(encodings), lengths_to_offsets(
                [len(encoding) for encoding in encodings]
            )
        content, text_offsets = raw_bytes(texts)
        split_offsets = self._safe_cuts(texts, content, text_offsets)
        cache_indices = self._number_pieces(binary_array(content, split_offsets))
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        ids = self._ids[expand_ranges(starts, lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(split_offsets, text_offsets)],
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts, token ends and per-text token offsets.

        Starts and ends are code point positions in the concatenated texts. If a character is split
        across tokens, each of those tokens spans the whole character.
        """
        if self._widths is None:
            encodings = self._tokenizer.encode_batch(texts.to_pylist(), False, False)
            token_counts = [len(encoding) for encoding in encodings]
            spans = np.array(
                [span for encoding in encodings for span in encoding.offsets], np.int64
            )
            text_starts = np.repeat(
                lengths_to_offsets(pc.utf8_length(texts).to_numpy())[:-1], token_counts
            )
            return *(spans.reshape(-1, 2).T + text_starts), lengths_to_offsets(
                token_counts
            )
        ids, offsets = self.encode(texts)
        byte_offsets = lengths_to_offsets(self._widths[ids])
        cumulative_chars = np.cumsum(raw_bytes(texts)[0] & 0xC0 != 0x80)
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
            offsets,
        )

    def _is_plain_byte_level(self) -> bool:
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and tokenizer.post_processor is None
            and not any(
                getattr(tokenizer.model, option, None) for option in unsupported_options
            )
            and not any(token.lstrip or token.rstrip for token in self._added.values())
            and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        )

    def _byte_widths(self) -> np.ndarray:
        """Return the byte length of each token by id. Vocabulary entries use one char per byte."""
        vocabulary = self._tokenizer.get_vocab()
        widths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        widths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._added.items():
            widths[token_id] = len(token.content.encode())
        return widths

    def _safe_cuts(
        self, texts: pa.Array, content: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return byte offsets where the byte-level regex splits regardless of context.

        These fall between an ASCII letter and an ASCII non-letter, or before a space followed by
        non-whitespace. Texts that contain an added token are not split.
        """
        is_letter = (content | 0x20) - ord("a") < 26
        # UTF-8 whitespace starts with a control byte, a space, C2, or E1 to E3.
        is_non_whitespace = (content > 0x20) & (content != 0xC2) & (content - 0xE1 > 2)
        is_non_whitespace[offsets[offsets < len(content)]] = False
        split_mask = np.zeros(len(content) + 1, bool)
        split_mask[1:-1] = is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
        split_mask[:-2] |= (content[:-1] == 0x20) & is_non_whitespace[1:]
        for token in self._added.values():
            for text_index in pc.indices_nonzero(
                pc.match_substring(texts, token.content)
            ).to_pylist():
                split_mask[offsets[text_index] : offsets[text_index + 1]] = False
        split_mask[offsets] = True
        return np.flatnonzero(split_mask)

    def _number_pieces(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, tokenizing and caching any misses."""
        while self._pieces.nbytes > self._memory_bytes and len(self._pieces):
            # Evict the newer half of the cache, since frequent pieces tend to be cached early.
            num_retained = len(self._pieces) // 2
            self._pieces, self._offsets = (
                self._pieces[:num_retained],
                self._offsets[: num_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        dict_encoded = pc.dictionary_encode(pieces)
        dict_indices = pc.index_in(self._pieces, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(dict_encoded.dictionary.take(misses))
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _learn(self, pieces: pa.Array) -> None:
        words = pieces.cast(pa.string()).to_pylist()
        batches = [
            words[i : i + _PIECES_PER_CALL]
            for i in range(0, len(words), _PIECES_PER_CALL)
        ]
        # Pass one sequence per call so that the library uses only this task's core.
        ids = _all_ids(
            self._tokenizer.encode_batch_fast([batch], True, False)[0]
            for batch in batches
        )
        ends = np.searchsorted(
            lengths_to_offsets(self._widths[ids]), raw_bytes(pieces)[1][1:]
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])


def _all_ids(encodings) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
