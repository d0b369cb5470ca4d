"""Build per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan (Bioinformatics, 2014). As in Egidi and Manzini (SPIRE 2017),
the round in which two adjacent suffixes diverge gives the length of their longest common prefix
(LCP). The merge reads only the transforms, so suffixes are never compared or sorted again.

A shard is a cyclic sequence of small integers, with 0 as the string terminator.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from feverline.llm.arrays import lengths_to_offsets

# Two ranks and a position must fit in a 64-bit sort key.
MAX_SHARD_SYMBOLS = 2**21 - 1


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start offset of each suffix of a shard, in sorted order."""

    preceding: np.ndarray
    starts: np.ndarray


def transform(symbols: np.ndarray, depth: int) -> BurrowsWheelerTransform:
    """Compute a shard's BWT, sorting suffixes by at least their first `depth` symbols.

    Uses prefix doubling, packing as many ranks as fit into the sort key at each step.
    """
    if len(symbols) > MAX_SHARD_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SHARD_SYMBOLS} symbols")
    ranks, prefix_len = symbols.astype(np.uint64), 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = (64 - len(symbols).bit_length()) // rank_bits
        keys = ranks.copy()
        for step in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -step * prefix_len)
        keys, starts = _stable_sort(keys)
        ranks[starts] = lengths_to_offsets(keys[1:] != keys[:-1])
        prefix_len *= ranks_per_key
        if prefix_len >= depth or ranks[starts[-1]] == len(symbols) - 1:
            return BurrowsWheelerTransform(symbols[starts - 1], starts)


def merge_shards(
    shards: Sequence[BurrowsWheelerTransform], depth: int, stride: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of the concatenated shards, up to `depth` symbols.

    The interleave records which shard supplies the row at each position of the merged order. It
    starts with the shards in sequence. Stably sorting it by the symbols preceding each row extends
    the sorted prefix by that many symbols. Each round processes `stride` symbols, by default as
    many as fit in a sort key. Each suffix's LCP with its predecessor is rounded down to whole
    rounds, and equals `depth` exactly when they match that far.
    """
    offsets = lengths_to_offsets([len(shard.starts) for shard in shards])
    preceding = np.concatenate([shard.preceding for shard in shards]).astype(np.uint64)
    lf_mapping = np.concatenate(
        [_last_to_first(s) + base for s, base in zip(shards, offsets)]
    )
    symbol_bits = max(1, int(preceding.max()).bit_length())
    stride = stride or (64 - len(preceding).bit_length()) // symbol_bits
    round_steps = [
        min(stride, depth - prefix_len) for prefix_len in range(0, depth, stride)
    ]
    lf_walks = {
        steps: _walk_back(preceding, lf_mapping, steps, symbol_bits)
        for steps in set(round_steps)
    }

    interleave = np.arange(len(preceding))
    block_ids, lcp = np.zeros((2, len(preceding)), np.int32)
    for steps in round_steps:
        contexts, targets = lf_walks[steps]
        contexts, order = _stable_sort(contexts.take(interleave))
        interleave = targets.take(interleave).take(order)
        block_ids = block_ids.take(order)
        same_prefix = (contexts[1:] == contexts[:-1]) & (
            block_ids[1:] == block_ids[:-1]
        )
        if not same_prefix.any():
            break
        lcp[1:] += same_prefix * np.int32(steps)
        block_ids[0] = 0
        np.cumsum(~same_prefix, out=block_ids[1:])
    starts = np.concatenate(
        [shard.starts + base for shard, base in zip(shards, offsets)]
    )
    return starts[interleave], lcp


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys in place, packing positions into the low bits. Return the keys and sort order."""
    position_bits = len(keys).bit_length()
    keys <<= position_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    order = (keys & (1 << position_bits) - 1).view(np.int64)
    keys >>= position_bits
    return keys, order


def _last_to_first(shard: BurrowsWheelerTransform) -> np.ndarray:
    """Return the LF mapping from each row to the row of the suffix starting one symbol earlier."""
    lf_mapping = np.empty(len(shard.starts), np.int64)
    lf_mapping[np.argsort(shard.preceding, kind="stable")] = np.arange(len(lf_mapping))
    return lf_mapping


def _walk_back(
    preceding: np.ndarray, lf_mapping: np.ndarray, steps: int, symbol_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `steps` symbols before each row, bit-packed, and the row that starts with them."""
    contexts, rows = preceding.copy(), lf_mapping
    for step in range(1, steps):
        contexts |= preceding.take(rows) << step * symbol_bits
        rows = lf_mapping.take(rows)
    return contexts, rows
