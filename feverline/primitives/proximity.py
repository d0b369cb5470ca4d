"""Exact spatiotemporal clustering and neighbourhood aggregation without an all-pairs comparison.

Events are bucketed into grid cells small enough that any two events in a cell are linked, so
clustering can operate on cells. Two nearby cells are connected as soon as a linked pair is found in
a sample of their sites (distinct event positions). If none is found and unsampled sites remain,
both cells are halved along every axis and the search continues on the subcells still within range.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    rint,
    sequence,
    sin,
    struct,
    unix_date,
    xxhash64,
)

from feverline.primitives.components import connected_components
from feverline.primitives.joins import lookup_join
from feverline.primitives.ordering import top_n_per_group
from feverline.sources.scratch import checkpoint

EARTH_RADIUS_KM = 6371.0
SITES_PER_CELL = 16

_SPATIAL_AXES = ("x", "y", "z")
_AXES = (*_SPATIAL_AXES, "t")
# Positions are quantised to about a micrometre so that subdivision terminates at single sites.
_STEPS_PER_KM = 2.0**30
# Block size in cells along each axis. Blocks are the join key for finding candidate cell pairs.
_BLOCK_CELLS = {"x": 4, "y": 4, "z": 4, "t": 1}
# Cells four times the base size are wider than a neighbourhood, so it intersects at most eight.
_COARSEST_GRID_LEVEL = -2


@dataclass(frozen=True)
class _LinkThresholds:
    """Maximum separation of linked events, as a chord distance and a number of days."""

    chord_km: float
    days: int

    @classmethod
    def of(cls, max_km: float, max_days: int) -> _LinkThresholds:
        if max_km <= 0 or max_days < 0:
            raise ValueError(
                "max_km must be positive and max_days must not be negative"
            )
        half_angle = min(max_km / EARTH_RADIUS_KM, math.pi) / 2
        return cls(2 * EARTH_RADIUS_KM * math.sin(half_angle), max_days)

    def along(self, axis: str) -> float:
        return self.days if axis == "t" else self.chord_km

    def in_cells(self, position: Column, axis: str) -> Column:
        """Convert a position to units of the largest cell whose corners are mutually in range."""
        return position / (
            self.days + 1 if axis == "t" else 0.999 * self.chord_km / math.sqrt(3)
        )

    def covers(self, deltas: dict[str, Column]) -> Column:
        squared_distance = sum(deltas[axis] * deltas[axis] for axis in _SPATIAL_AXES)
        return (squared_distance <= self.chord_km**2) & (
            F.abs(deltas["t"]) <= self.days
        )


def cluster_events(
    events_df: DataFrame,
    id_column: str,
    by: Sequence[str],
    max_km: float,
    max_days: int | None,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Add `component`, the ID of each event's connected component in the graph of linked events.

    Two events are linked if they have the same `by` values and are within `max_km` (great-circle
    distance) and `max_days` of each other. Each event needs a unique integer ID, a finite
    `latitude` and `longitude`, and a `date` unless `max_days` is None.
    """
    thresholds = _LinkThresholds.of(max_km, max_days or 0)
    day = lit(0) if max_days is None else unix_date("date")
    with_site_df = checkpoint(events_df.withColumn("site", _site(by, day)))
    sites_df = with_site_df.groupBy("site").agg(F.min(id_column).alias("node"))
    cells_df = checkpoint(_summarise_cells(sites_df, thresholds, 0, sites_per_cell))
    edges_df = _link_cells(
        sites_df,
        _find_candidate_cell_pairs(cells_df, thresholds),
        thresholds,
        sites_per_cell,
    )
    components_df = lookup_join(
        cells_df.select("cell", "node"), connected_components(edges_df), ["node"]
    )
    return lookup_join(
        with_site_df.withColumn("cell", _cell(thresholds, 0)),
        components_df.select("cell", coalesce("component", "node").alias("component")),
        ["cell"],
    ).drop("site", "cell")


def neighbourhood_totals(
    points_df: DataFrame, value_column: str, max_km: float, sites_per_cell: int = 128
) -> DataFrame:
    """Add the count (`neighbours`) and value sum (`total`) of points within `max_km`, self included.

    Each site is joined to the surrounding cells. Cells entirely within the radius contribute their
    pre-aggregated totals. Partially covered cells are subdivided until they have few enough sites to
    check individually, so the cost scales with the perimeter rather than the neighbour count.
    """
    thresholds = _LinkThresholds.of(max_km, 0)
    centre = col("centre")
    with_site_df = checkpoint(points_df.withColumn("site", _site([], lit(0))))
    site_aggs = count("*").alias("neighbours"), F.sum(value_column).alias("total")
    sites_df = checkpoint(with_site_df.groupBy("site").agg(*site_aggs))
    sum_aggs = F.sum("neighbours").alias("neighbours"), F.sum("total").alias("total")
    deltas = {a: (col("low")[a] - centre[a], centre[a] - col("high")[a]) for a in _AXES}
    intersects = thresholds.covers(
        {axis: greatest(*deltas[axis], lit(0)) for axis in _AXES}
    )
    contains = thresholds.covers({axis: least(*deltas[axis]) for axis in _AXES})
    in_radius = thresholds.covers(
        {axis: col("site")[axis] - centre[axis] for axis in _AXES}
    )

    def coarse_index(axis: str, offset: float) -> Column:
        return floor(
            thresholds.in_cells(centre[axis] + offset, axis) * 2.0**_COARSEST_GRID_LEVEL
        )

    ranges = {
        a: (coarse_index(a, -thresholds.chord_km), coarse_index(a, thresholds.chord_km))
        for a in _SPATIAL_AXES
    }
    candidates_df = _explode_cell_ranges(
        sites_df.select(col("site").alias("centre")), ranges
    )
    partial_totals = []
    for level in itertools.count(_COARSEST_GRID_LEVEL):
        with_cell_df = sites_df.withColumn("cell", _cell(thresholds, level))
        is_small = (count("*") <= sites_per_cell).alias("complete")
        cells_df = with_cell_df.groupBy("cell").agg(
            *_bounding_box(), is_small, *sum_aggs
        )
        matched_df = checkpoint(
            lookup_join(candidates_df, cells_df, ["cell"], "inner", intersects)
        )
        boundary_df = matched_df.filter(~contains).select("centre", "cell", "complete")
        in_radius_df = lookup_join(
            boundary_df.filter("complete"), with_cell_df, ["cell"], "inner", in_radius
        )
        partial_totals += [
            df.select("centre", "neighbours", "total")
            for df in (matched_df.filter(contains), in_radius_df)
        ]
        if boundary_df.filter("NOT complete").isEmpty():
            break
        child_ranges = {
            axis: (2 * col("cell")[axis], 2 * col("cell")[axis] + 1)
            for axis in _SPATIAL_AXES
        }
        candidates_df = _explode_cell_ranges(
            boundary_df.filter("NOT complete"), child_ranges
        )
    totals_df = (
        reduce(DataFrame.union, partial_totals)
        .groupBy(centre.alias("site"))
        .agg(*sum_aggs)
    )
    return lookup_join(with_site_df, totals_df, ["site"]).drop("site")


def _explode_cell_ranges(
    centres_df: DataFrame, ranges: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Pair each `centre` with every `cell` in the given per-axis index ranges."""
    for axis, (first, last) in ranges.items():
        centres_df = centres_df.withColumn(axis, explode(sequence(first, last)))
    cell = struct("centre.group", *_SPATIAL_AXES, lit(0).cast("bigint").alias("t"))
    return centres_df.select("centre", cell.alias("cell"))


def _bounding_box() -> list[Column]:
    return [
        struct(*[agg_func(f"site.{axis}").alias(axis) for axis in _AXES]).alias(corner)
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]


def _site(by: Sequence[str], day: Column) -> Column:
    """Build a struct of an event's group, Earth-centred coordinates in km and day number."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    unit_vector = {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }
    return struct(
        struct(lit(0).alias("_all"), *by).alias("group"),
        *[
            (
                rint(coordinate * (EARTH_RADIUS_KM * _STEPS_PER_KM)) / _STEPS_PER_KM
            ).alias(axis)
            for axis, coordinate in unit_vector.items()
        ],
        day.alias("t"),
    )


def _cell(thresholds: _LinkThresholds, level: int) -> Column:
    """Return the grid cell containing `site` at `level`. Each level halves the cell size."""
    site = col("site")
    indexes = [
        floor(thresholds.in_cells(site[a], a) * 2.0**level).alias(a) for a in _AXES
    ]
    return struct(site["group"].alias("group"), *indexes)


def _summarise_cells(
    sites_df: DataFrame, thresholds: _LinkThresholds, level: int, limit: int
) -> DataFrame:
    """Return each cell's bounding box, up to `limit` sampled sites and a completeness flag."""
    with_cell_df = sites_df.withColumn("cell", _cell(thresholds, level))
    bounds_df = with_cell_df.groupBy("cell").agg(
        F.min("node").alias("node"),
        *_bounding_box(),
        (count("*") <= limit).alias("complete"),
    )
    sampled_df = top_n_per_group(
        with_cell_df, ["cell"], [xxhash64("node"), "node"], limit, "position"
    )
    return bounds_df.join(
        sampled_df.groupBy("cell").agg(collect_list("site").alias("sites")), "cell"
    )


def _find_candidate_cell_pairs(
    cells_df: DataFrame, thresholds: _LinkThresholds
) -> DataFrame:
    """Pair each cell with the cells in the blocks within range, returning each pair once."""
    blocks_df = cells_df.select(
        struct("*").alias("far"),
        "cell.group",
        *[floor(col("cell")[axis] / _BLOCK_CELLS[axis]).alias(axis) for axis in _AXES],
    )
    probe_df = cells_df.select(struct("*").alias("near"), "cell.group")
    for axis in _AXES:
        first, last = (
            floor(thresholds.in_cells(bound, axis) / _BLOCK_CELLS[axis])
            for bound in (
                col("near.low")[axis] - thresholds.along(axis),
                col("near.high")[axis] + thresholds.along(axis),
            )
        )
        probe_df = probe_df.withColumn(axis, explode(sequence(first, last)))
    a, b = col("near.node"), col("far.node")
    pairs_df = probe_df.join(blocks_df, ["group", *_AXES]).filter(a < b)
    return pairs_df.select(a.alias("a"), b.alias("b"), "near", "far")


def _link_cells(
    sites_df: DataFrame, pairs_df: DataFrame, thresholds: _LinkThresholds, limit: int
) -> DataFrame:
    """Refine candidate pairs into edges (`a`, `b`) between level-0 cells with linked sites."""
    edge_dfs = []
    for level in itertools.count():
        evaluated_df = checkpoint(_evaluate_cell_pairs(pairs_df, thresholds))
        edge_dfs.append(evaluated_df.filter("linked").select("a", "b"))
        unresolved_df = evaluated_df.filter("NOT linked AND NOT complete")
        unresolved_df = unresolved_df.join(edge_dfs[-1], ["a", "b"], "left_anti")
        if unresolved_df.isEmpty():
            break

        parents_df = unresolved_df.select(
            explode(array("near_cell", "far_cell")).alias("cell")
        )
        sites_df = sites_df.withColumn("cell", _cell(thresholds, level))
        sites_df = checkpoint(
            lookup_join(sites_df, parents_df.distinct(), ["cell"], "left_semi").drop(
                "cell"
            )
        )
        subcells_df = checkpoint(
            _summarise_cells(sites_df, thresholds, level + 1, limit)
            .select(struct("*").alias("part"), col("sites")[0].alias("site"))
            .select(_cell(thresholds, level).alias("parent"), "part")
        )
        pairs_df = unresolved_df
        for side in ("near", "far"):
            pairs_df = lookup_join(
                pairs_df,
                subcells_df.toDF(f"{side}_cell", side),
                [f"{side}_cell"],
                "inner",
            )
    return reduce(DataFrame.union, edge_dfs)


def _evaluate_cell_pairs(pairs_df: DataFrame, thresholds: _LinkThresholds) -> DataFrame:
    """Prune pairs by bounding-box distance, then check the remaining sampled sites for a link."""
    near, far = col("near"), col("far")
    box_gaps = {
        axis: greatest(
            near["low"][axis] - far["high"][axis],
            far["low"][axis] - near["high"][axis],
            lit(0),
        )
        for axis in _AXES
    }

    def has_linked_site(site: Column) -> Column:
        return exists(
            far["sites"],
            lambda other: thresholds.covers({a: site[a] - other[a] for a in _AXES}),
        )

    return pairs_df.filter(thresholds.covers(box_gaps)).select(
        "a",
        "b",
        near["cell"].alias("near_cell"),
        far["cell"].alias("far_cell"),
        exists(near["sites"], has_linked_site).alias("linked"),
        (near["complete"] & far["complete"]).alias("complete"),
    )
