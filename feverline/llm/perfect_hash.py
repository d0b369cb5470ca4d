"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets of about two keys each. Each bucket stores a pilot, which selects a
hash function that maps its keys to free slots. Single-key buckets are assigned last and encode a
free slot directly as a negative pilot. As a result, `n` keys fill exactly `n` slots, and a lookup
reads one pilot.
"""

from __future__ import annotations

import numpy as np

from feverline.llm.arrays import GOLDEN_RATIO, mix64


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for a table of `n_keys` keys."""
    return n_keys // 2 + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each 64-bit key in a table of `n_keys` keys."""
    return (mix64(keys) % bucket_count(n_keys)).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its pilot. An unknown key maps to another key's slot."""
    displaced = keys.astype(np.uint64) + (pilots + 1).astype(np.uint64) * GOLDEN_RATIO
    return np.where(pilots < 0, ~pilots, (mix64(displaced) % n_keys).astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that give each key a unique slot. Equal-sized buckets are searched together."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("a perfect hash needs distinct keys")
    buckets = compute_buckets(keys, len(keys))
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(len(keys)))
    sorted_indices = np.argsort(buckets, kind="stable")
    pilots = np.zeros(len(bucket_sizes), np.int32)
    occupied = np.zeros(len(keys), bool)
    for size in range(bucket_sizes.max(), 1, -1):
        pending = sorted_indices[bucket_sizes[buckets[sorted_indices]] == size].reshape(
            -1, size
        )
        while len(pending):
            slots = compute_slots(keys[pending], pilots[buckets[pending]], len(keys))
            accepted = _resolve_slot_conflicts(slots, occupied)
            occupied[slots[accepted]] = True
            pending = pending[~accepted]
            pilots[buckets[pending[:, 0]]] += 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots


def _resolve_slot_conflicts(slots: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that use only free slots and are the first to claim each one."""
    accepted = ~occupied[slots].any(axis=1)
    is_first = np.zeros(slots[accepted].shape, bool)
    is_first.flat[np.unique(slots[accepted], return_index=True)[1]] = True
    accepted[accepted] = is_first.all(axis=1)
    return accepted
