"""Finding windows of a text that resemble a benchmark item, inside a task.

A window has as many shingles as the item. Its SimHash is looked up block by block in tables of the
items' fingerprints, which is sure to find every item within the radius. The exact similarity then
decides. A shingle weighs as much as it has letters, so runs of short, common words count for
little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from feverline.llm.arrays import (
    HashSet,
    SpanHasher,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_by_size,
    find_runs,
)
from feverline.llm.documents import NormalizedTexts
from feverline.llm.hamming import BITS, segment_balls

# Intermediate arrays have about this many rows, whatever the texts and the items hold.
_ROWS_PER_CHUNK = 1 << 16
_ROUNDING_TOLERANCE = 1e-9


class Shingles:
    """The `hashes` and `weights` of all runs of `width` words, text by text from `offsets`."""

    def __init__(self, folded: NormalizedTexts, width: int) -> None:
        starts = folded.word_starts
        ends = folded.word_ends
        first_words = np.searchsorted(starts, folded.offsets)
        counts = np.maximum(np.diff(first_words) - width + 1, 0)
        words = expand_ranges(first_words[:-1], counts)
        letters = lengths_to_offsets(ends - starts)
        word_hashes = SpanHasher(folded.characters).spans(starts, ends)
        self.offsets = lengths_to_offsets(counts)
        self.hashes = SpanHasher(word_hashes).sliding(width)[words]
        self.weights = letters[words + width] - letters[words]
        self.character_starts = starts[words]
        self.character_ends = ends[words + width - 1]

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The weighted SimHash of windows, from prefix sums over the shingles that they cover."""
        low = starts.min()
        size = ends.max() - starts.min() + 1
        opened = np.bincount(starts - low, minlength=size) - np.bincount(
            ends - low, minlength=size
        )
        covered = low + np.flatnonzero(np.cumsum(opened))
        bits = (
            np.unpackbits(self.hashes[covered].view(np.uint8))
            .reshape(-1, BITS)
            .view(np.int8)
        )
        votes = np.zeros((len(covered) + 1, BITS), np.int64)
        np.cumsum((2 * bits - 1) * self.weights[covered, None], axis=0, out=votes[1:])
        is_set = (
            votes[np.searchsorted(covered, ends)]
            > votes[np.searchsorted(covered, starts)]
        )
        return np.packbits(is_set).view(np.uint64)


class BenchmarkIndex:
    """Items that each have at least `width` words, ready to be searched for."""

    def __init__(
        self, items: pa.Array, width: int, radius: int, min_similarity: float
    ) -> None:
        self._width = width
        self._radius = radius
        self._floor = min_similarity - _ROUNDING_TOLERANCE
        self._items = Shingles(NormalizedTexts(items), width)
        offsets = self._items.offsets
        self._known = HashSet(np.unique(self._items.hashes))
        self._fingerprints = np.concatenate(
            [
                self._items.fingerprints(offsets[:-1][rows], offsets[1:][rows])
                for rows in chunk_by_size(np.diff(offsets), _ROWS_PER_CHUNK)
            ]
        )
        self._sizes, size_numbers = np.unique(np.diff(offsets), return_inverse=True)
        self._lightest = np.full(len(self._sizes), np.inf)
        item_weights = np.add.reduceat(self._items.weights, offsets[:-1])
        np.minimum.at(self._lightest, size_numbers, item_weights)

        # An item is entered under a ball of radius 1 in each block, so a window needs one probe.
        self._tables = {}
        for mask, ball in segment_balls(radius, radius // 2 + 1).items():
            neighbours = self._fingerprints[:, None] ^ np.array(ball, np.uint64)
            keys = _block_keys(neighbours, size_numbers[:, None], mask).ravel()
            order = np.argsort(keys)
            self._tables[mask] = keys[order], (order // len(ball)).astype(np.int32)

    def search(self, folded: NormalizedTexts) -> Iterator[pa.RecordBatch]:
        """Every window that is within the radius of an item and similar enough to it.

        The columns are the numbers of the `text` and the `item`, the window's `start` and `end` in
        code points, the `distance` of the fingerprints and the `similarity`.
        """
        shingles = Shingles(folded, self._width)
        for starts, ends, size_numbers in self._windows(shingles):
            fingerprints = shingles.fingerprints(starts, ends)
            for windows, items in self._within_radius(fingerprints, size_numbers):
                similarity = self._similarity(
                    shingles, starts[windows], ends[windows], items
                )
                first = shingles.character_starts[starts[windows]]
                texts = folded.text_at(first)
                text_starts = folded.offsets[texts] + 1
                distances = np.bitwise_count(
                    fingerprints[windows] ^ self._fingerprints[items]
                )
                columns = {
                    "text": texts,
                    "item": items,
                    "start": first - text_starts,
                    "end": shingles.character_ends[ends[windows] - 1] - text_starts,
                    "distance": distances.astype(np.int32),
                    "similarity": similarity,
                }
                yield pa.record_batch(columns).filter(similarity >= self._floor)

    def _windows(
        self, shingles: Shingles
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Windows of every item size at every word, but for those that provably cannot pass.

        The weight that a window shares with any item is at most that of its shingles that occur in
        some item. To pass, this must reach the wanted share of the window and of the lightest item
        of its size. A text shorter than an item is one window.
        """
        hits, _ = self._known.find(shingles.hashes)
        known = lengths_to_offsets(shingles.weights[hits])
        weights = lengths_to_offsets(shingles.weights)
        texts = np.searchsorted(shingles.offsets, hits, "right") - 1
        text_starts = shingles.offsets[texts]
        text_ends = shingles.offsets[texts + 1]
        after_previous = np.maximum(text_starts, np.append(0, hits + 1)[:-1])
        reach = np.append(hits + 1, len(weights))
        for rows in chunk_by_size(
            np.full(len(hits), len(self._sizes)), _ROWS_PER_CHUNK
        ):
            # Each row holds the windows whose first hit is that row's, and each column one size.
            lengths = np.minimum(
                self._sizes, (text_ends[rows] - text_starts[rows])[:, None]
            )
            last_needed = np.searchsorted(
                known, known[rows, None] + self._floor * self._lightest
            )
            first = np.maximum(
                reach[last_needed - 1] - lengths, after_previous[rows, None]
            ).ravel()
            last = np.minimum(hits[rows, None], text_ends[rows, None] - lengths).ravel()
            counts = np.maximum(last - first + 1, 0)
            for cells in chunk_by_size(counts, _ROWS_PER_CHUNK):
                owners = cells.start + lengths_to_segment_ids(counts[cells])
                starts = expand_ranges(first[cells], counts[cells])
                ends = starts + lengths.ravel()[owners]
                shared = (
                    known[np.searchsorted(hits, ends)]
                    - known[np.searchsorted(hits, starts)]
                )
                able = shared >= self._floor * (weights[ends] - weights[starts])
                if able.any():
                    yield starts[able], ends[able], owners[able] % len(self._sizes)

    def _within_radius(
        self, fingerprints: np.ndarray, size_numbers: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The distinct pairs of a window and an item of its size whose fingerprints are close."""
        found = []
        for mask, (keys, entries) in self._tables.items():
            probes = _block_keys(fingerprints, size_numbers, mask)
            first = np.searchsorted(keys, probes)
            matches = np.searchsorted(keys, probes, "right") - first
            for rows in chunk_by_size(matches, _ROWS_PER_CHUNK):
                windows = rows.start + lengths_to_segment_ids(matches[rows])
                items = entries[expand_ranges(first[rows], matches[rows])]
                distances = np.bitwise_count(
                    fingerprints[windows] ^ self._fingerprints[items]
                )
                found.append(
                    (windows * len(self._fingerprints) + items)[
                        distances <= self._radius
                    ]
                )
        windows, items = np.divmod(
            np.unique(np.concatenate(found)), len(self._fingerprints)
        )
        for rows in chunk_by_size(self._sizes[size_numbers[windows]], _ROWS_PER_CHUNK):
            yield windows[rows], items[rows]

    def _similarity(
        self,
        shingles: Shingles,
        starts: np.ndarray,
        ends: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """The weighted Jaccard similarity of the multisets of shingles of windows and items."""
        item_starts = self._items.offsets[items]
        item_sizes = self._items.offsets[items + 1] - item_starts
        ours = expand_ranges(starts, ends - starts)
        theirs = expand_ranges(item_starts, item_sizes)
        pairs = np.concatenate(
            [lengths_to_segment_ids(ends - starts), lengths_to_segment_ids(item_sizes)]
        )
        hashes = np.concatenate([shingles.hashes[ours], self._items.hashes[theirs]])
        weights = np.concatenate([shingles.weights[ours], -self._items.weights[theirs]])
        order = np.lexsort((hashes, pairs))
        distinct, _ = find_runs(pairs[order], hashes[order])
        surplus = np.add.reduceat(weights[order], distinct)
        unmatched = np.bincount(pairs[order][distinct], abs(surplus))
        total = np.bincount(pairs, abs(weights))
        return (total - unmatched) / (total + unmatched)


def _block_keys(
    fingerprints: np.ndarray, size_numbers: np.ndarray, mask: int
) -> np.ndarray:
    return mix64(size_numbers) ^ (fingerprints & mask)
