"""The last step of `neighbours`: searching one block of members inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BRANCHING_FACTOR = 4
# So many boxes are opened at once, which bounds the memory however wide the searches are.
_MAX_OPEN_BOXES = 1024


class _TreeLevel(NamedTuple):
    """Boxes, of which number `i` covers the items from `edges[i]` up to `edges[i + 1]` below it."""

    edges: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def search_block(
    members: pa.Table,
    searches: pa.Table,
    axes: Sequence[str],
    categories: Sequence[str],
    k: int,
    leaf_rows: int,
) -> pa.Table:
    """For each search's `id`, the `k` nearest members of its `pool` within its `radius`.

    They come as `other_id` and `squared` distance. A member whose categories cost less than the
    search's `penalty` is left to the search of a narrower pool, so that no pair is returned twice.
    """
    members = members.sort_by([("pool", "ascending"), ("passed", "ascending")])

    def numbered(name: str) -> list[np.ndarray]:
        """A column of the searches and of the members as numbers in its order, with 0 for null."""
        values = pa.chunked_array(
            searches[name].chunks + members[name].chunks
        ).combine_chunks()
        numbers = pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int32)
        return np.split(numbers * np.asarray(values.is_valid()), [len(searches)])

    def nearest(who: np.ndarray, others: np.ndarray, squared: np.ndarray) -> np.ndarray:
        order = np.lexsort((other_ids[others], squared, who))
        order = order[
            _is_run_start(who[order]) | _is_run_start(other_ids[others[order]])
        ]
        return order[_offsets_within_runs(who[order]) < k]

    def compare(who: np.ndarray, others: np.ndarray) -> list[np.ndarray]:
        squared = sum(
            (x.take(others) - own.take(who)) ** 2 for x, own in zip(points, centres)
        )
        near = np.flatnonzero(squared <= radii.take(who))
        who, others, costs = who[near], others[near], np.zeros(len(near), np.int32)
        for own, other in kinds:
            own, other = own[who], other[others]
            costs += (own != other) * (np.sign(own) + np.sign(other))
        pairs = [who, others, squared[near] + costs, costs]
        within = (pairs[2] <= radii[who]) & (own_ids[who] != other_ids[others])
        pairs = [column[within] for column in pairs]
        best = nearest(*pairs[:3])
        return [column[best] for column in pairs]

    def descend(
        depth: int, who: np.ndarray, boxes: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        if depth == len(levels):
            yield compare(who, boxes)
            return
        edges, lows, highs = levels[depth]
        own = centres.take(who, axis=1)
        gaps = own.clip(lows.take(boxes, axis=1), highs.take(boxes, axis=1)) - own
        touched = np.flatnonzero(sum(gaps**2) + penalties[who] <= radii[who])
        for start in range(0, len(touched), _MAX_OPEN_BOXES):
            opened = touched[start : start + _MAX_OPEN_BOXES]
            firsts = edges[boxes[opened]]
            sizes = edges[boxes[opened] + 1] - firsts
            inside = np.repeat(firsts + sizes - np.cumsum(sizes), sizes) + np.arange(
                sizes.sum()
            )
            yield from descend(depth + 1, np.repeat(who[opened], sizes), inside)

    who = others = np.zeros(0, np.intp)
    squared = np.zeros(0)
    if len(members) and len(searches):
        points, centres = (
            np.array([t[x].to_numpy() for x in axes]) for t in (members, searches)
        )
        wanted, penalties, radii = (
            searches[n].to_numpy() for n in ("pool", "penalty", "radius")
        )
        (own_ids, other_ids), *kinds = map(numbered, ["id", *categories])
        pools, levels = _build_box_tree(members["pool"].to_numpy(), points, leaf_rows)
        roots = np.searchsorted(pools, wanted).clip(max=len(pools) - 1)
        here = np.flatnonzero(pools[roots] == wanted)
        found = [compare(who, others), *descend(0, here, roots[here])]
        who, others, squared, costs = map(np.concatenate, zip(*found))
        best = nearest(who, others, squared)
        best = best[costs[best] == penalties[who[best]]]
        who, others, squared = who[best], others[best], squared[best]
    return pa.table(
        {
            "id": searches["id"].take(who),
            "other_id": members["id"].take(others),
            "squared": squared,
        }
    )


def _build_box_tree(
    pools: np.ndarray, points: np.ndarray, leaf_rows: int
) -> tuple[np.ndarray, list[_TreeLevel]]:
    """The distinct pools of sorted members, and levels of boxes from one per pool to the leaves."""
    levels, lows, highs = [], points, points
    while not levels or not _is_run_start(pools).all():
        starts = np.flatnonzero(
            _offsets_within_runs(pools) % (_BRANCHING_FACTOR if levels else leaf_rows)
            == 0
        )
        lows = np.minimum.reduceat(lows, starts, axis=1)
        highs = np.maximum.reduceat(highs, starts, axis=1)
        levels.append(_TreeLevel(np.append(starts, len(pools)), lows, highs))
        pools = pools[starts]
    return pools, levels[::-1]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value begins a run of equal ones."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return begins


def _offsets_within_runs(values: np.ndarray) -> np.ndarray:
    places = np.arange(len(values))
    return places - np.maximum.accumulate(places * _is_run_start(values))
