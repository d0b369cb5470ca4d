"""Building blocks for the work inside a task: runs, ranges and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of rows that are equal in all the columns."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into stretches whose sizes add up to less than `limit` plus their last item."""
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by a key, so that no group is spread over two."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last = find_runs(batch[key].to_numpy())[0][-1]
        yield batch[:last]
        pending = [batch[last:]]
    yield from pending


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class SpanHasher:
    """Hashes any stretch of a sequence in constant time, from polynomial prefix sums."""

    def __init__(self, symbols: np.ndarray) -> None:
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.broadcast_to(np.uint64(base), len(symbols)))

        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(powers(GOLDEN_RATIO) * symbols, out=self._sums[1:])
        self._inverses = powers(pow(GOLDEN_RATIO, -1, 2**64))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of non-empty stretches, ends exclusive."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def sliding(self, width: int) -> np.ndarray:
        """The hashes of all stretches of one width, by their start."""
        sums = self._sums[width:] - self._sums[:-width]
        sums *= self._inverses[: len(sums)]
        return mix64(sums)


class HashSet:
    """Sorted, distinct hashes, with a sieve that turns most strangers away before a search."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self._mask = (1 << min(26, len(hashes).bit_length() + 6)) - 1
        self._sieve = np.zeros(self._mask + 1, bool)
        self._sieve[hashes.view(np.int64) & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the hashes that are members, and the number of each in the set."""
        sieved = np.flatnonzero(self._sieve.take(hashes.view(np.int64) & self._mask))
        numbers = np.searchsorted(self.hashes, hashes[sieved]).clip(
            max=len(self.hashes) - 1
        )
        found = self.hashes[numbers] == hashes[sieved]
        return sieved[found], numbers[found]
