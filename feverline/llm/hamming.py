"""Multi-index hashing of 64-bit fingerprints (Norouzi, Punjani and Fleet, CVPR 2012)."""

from __future__ import annotations

from itertools import combinations

BITS = 64
ALL_BITS = 2**BITS - 1


def split_mask(mask: int, parts: int) -> list[int]:
    """Split the set bits of a mask into `parts` masks of consecutive bits, as evenly as possible."""
    bits = _single_bits(mask)
    return [
        sum(bits[len(bits) * i // parts : len(bits) * (i + 1) // parts])
        for i in range(parts)
    ]


def segment_balls(radius: int, n_segments: int) -> dict[int, list[int]]:
    """Map each segment's mask to the XOR masks that enumerate a small Hamming ball within it.

    If two fingerprints differ in at most `radius` bits, one of these XOR masks makes them match in
    its segment, because falling outside every ball requires at least `radius + 1` differing bits.
    """
    if not 0 <= radius < BITS or not 1 <= n_segments <= BITS:
        raise ValueError(
            f"the radius must be 0 to {BITS - 1}, and the segments 1 to {BITS}"
        )
    balls = {}
    for index, mask in enumerate(split_mask(ALL_BITS, n_segments)[: radius + 1]):
        distances = range((radius - index) // n_segments + 1)
        bits = _single_bits(mask)
        balls[mask] = [
            sum(flip) for distance in distances for flip in combinations(bits, distance)
        ]
    return balls


def _single_bits(mask: int) -> list[int]:
    return [1 << bit for bit in range(BITS) if mask >> bit & 1]
