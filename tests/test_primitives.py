"""Tests for the skew-tolerant primitives, using hot keys and brute-force reference results."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    collect_set,
    desc,
    desc_nulls_last,
    expr,
    lag,
    spark_partition_id,
)

from feverline.primitives import neighbours, ordering, quantiles
from feverline.primitives.components import connected_components
from feverline.primitives.concurrency import run_concurrently
from feverline.primitives.joins import lookup_join, with_aggregates
from feverline.primitives.layout import repartition_deterministically
from feverline.primitives.neighbours import nearest_neighbours
from feverline.primitives.proximity import EARTH_RADIUS_KM, cluster_events
from tests.building import collect_column, make_df, new_session


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_df(session):
    """Build 600 rows with nulls and ties; about a third have a hot key and a sixth a null key."""
    rng = random.Random(3)
    group_keys = ["hot", "hot", None, "", 'é"\n', "x"]
    rows = [
        (
            i,
            rng.choice(group_keys),
            rng.choice([None, -0.0, 1.0, rng.random()]),
            rng.randint(0, 9),
        )
        for i in range(600)
    ]
    return make_df(
        session, "id bigint, g string, x double, n bigint", rows
    ).repartition(5)


def test_lookup_matches_null_keys_and_keeps_unmatched_rows(spark):
    df = make_df(spark, "id int, k string", [(1, "a"), (2, None), (3, "b")])
    lookup_df = make_df(spark, "k string, v int", [("a", 10), (None, 20)])
    assert collect_column(lookup_join(df, lookup_df, ["k"]), "v", "id") == [
        10,
        20,
        None,
    ]


@pytest.mark.parametrize(
    ("row_key", "table_key"),
    [(("int", 7), ("bigint", 7)), (("double", -0.0), ("double", 0.0))],
)
def test_lookup_matches_equal_keys_with_different_representations(
    crowded, row_key, table_key
):
    df = make_df(crowded, f"k {row_key[0]}", [row_key[1:]])
    lookup_df = make_df(crowded, f"k {table_key[0]}, v int", [(table_key[1], 10)])
    assert lookup_join(df, lookup_df, ["k"]).first().v == 10


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    session = new_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 4 > 0, 0, id % 999) AS k", "id"
    )
    joined_df = with_aggregates(df, ["k"], largest=F.max("id"))
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("k").agg(F.sum(expr("largest - id")))
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    plan = get_executed_plan(
        ordering.top_n_per_group(make_skewed_df(spark), ["g"], ["id"], 2, "place")
    )
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_totals_match_native_window(crowded, by):
    df = make_skewed_df(crowded)
    sort_order = [*ordering.descending("x"), "id"]
    actual_df = ordering.add_running_totals(
        df, sort_order, {"so_far": "n"}, by, overall={"in_all": "n"}
    )
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy(desc_nulls_last("x"), "id")
    expected_df = df.withColumns(
        {
            "so_far": F.sum("n").over(ordered_window),
            "in_all": F.sum("n").over(group_window),
        }
    )
    assert actual_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


@pytest.mark.parametrize(("before", "after"), [(3, 0), (1, 1), (0, 2), (25, 25)])
def test_sliding_window_matches_native_window(crowded, before, after):
    def sum_over_frame(spec):
        return {"near": F.sum("id").over(spec.rowsBetween(-before, after))}

    df = make_skewed_df(crowded)
    sort_order = [*ordering.nulls_last("x"), "id"]
    actual_df = ordering.SlidingWindow(df, ["g"], sort_order, before, after).add(
        df, sum_over_frame
    )
    expected_df = df.withColumns(
        sum_over_frame(Window.partitionBy("g").orderBy(asc_nulls_last("x"), "id"))
    )
    assert actual_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


def test_sliding_window_splits_hot_key_across_partitions(spark):
    session = new_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "200")
    df = session.range(150_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS g", "7 AS day", "id"
    )
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    result_df = ordering.SlidingWindow(df, ["g"], ["day", "id"], before=3).add(
        df, lambda spec: {"rows": F.count("*").over(spec.rowsBetween(*unbounded_frame))}
    )
    row_count, max_partition_size = result_df.agg(F.count("*"), F.max("rows")).first()
    assert row_count == 150_000 and max_partition_size < 2 * ordering.DEFAULT_SLICE_ROWS


def test_sliding_window_balances_partitions_in_one_shuffle(spark):
    df = spark.range(150_000).selectExpr("if(id % 3 = 0, -1, id % 5000) AS g", "id")
    window = ordering.SlidingWindow(df, ["g"], ["id"], before=1)
    result_df = window.add(df, lambda spec: {"previous": lag("id").over(spec)})
    partition_sizes = [
        size for _, size in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.5 * 150_000 / 8
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_sliding_window_output_is_globally_sorted(request, session):
    df = make_skewed_df(request.getfixturevalue(session))
    window = ordering.SlidingWindow(
        df, ["g"], [*ordering.nulls_last("x"), "id"], before=1
    )
    result_df = window.add(df, lambda spec: {"previous": lag("id").over(spec)})
    assert (
        result_df.collect()
        == result_df.orderBy(*map(asc_nulls_last, ["g", "x", "id"])).collect()
    )


def test_row_numbers_are_correct_when_slice_count_is_capped(crowded, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_CUTS", 4)
    ranked_df = ordering.add_row_numbers(make_skewed_df(crowded), ["id"])
    assert collect_column(ranked_df, "ranking", "id") == list(range(1, 601))


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_group_medians_interpolate(request, session):
    df = make_skewed_df(request.getfixturevalue(session))
    values_by_group = defaultdict(list)
    for row in df.dropna(subset=["x"]).collect():
        values_by_group[row.g].append(row.x)
    actual = {
        row.g: row.x for row in quantiles.group_medians(df, ["g"], ["x", "n"]).collect()
    }
    assert actual == pytest.approx(
        {group: np.median(values) for group, values in values_by_group.items()}
    )


@pytest.mark.parametrize("session", ["spark", "crowded"])
@pytest.mark.parametrize("size", [1, 2, 10_001, 40_000])
def test_column_quantiles_are_exact(request, session, size):
    df = (
        request.getfixturevalue(session)
        .range(0, size, 1, 7)
        .selectExpr(
            "tan(id) AS spread",
            "double(id % 2) AS two_values",
            "double(NULL) AS nothing",
        )
    )
    probabilities = [0, 0.25, 0.5, 0.5001, 1]
    actual = quantiles.column_quantiles(df, df.columns, probabilities)
    assert set(actual) == {"spread", "two_values"}
    for name, values in actual.items():
        assert values == pytest.approx(
            np.quantile(df.toArrow()[name], probabilities), rel=1e-9
        )


def test_quantiles_handle_single_bin_and_extreme_values(crowded):
    rng = random.Random(4)
    extremes = [0.0, -0.0, 5e-324, -5e-324, 1e-300, -1e-300, 1.0, -1.0, 1e300, -1e300]
    rows = [(i % 3, 1e9 + rng.random(), rng.choice(extremes)) for i in range(1000)]
    df = make_df(crowded, "g int, close double, far double", rows)
    probabilities = [i / 10 for i in range(11)]
    for name, actual in quantiles.column_quantiles(
        df, ["close", "far"], probabilities
    ).items():
        expected = np.quantile(df.toArrow()[name], probabilities)
        assert actual == pytest.approx(expected, rel=1e-13, abs=0)
    for row in quantiles.group_medians(df, ["g"], ["close", "far"]).collect():
        expected = np.median(
            [values for group, *values in rows if group == row.g], axis=0
        )
        assert [row.close, row.far] == pytest.approx(expected, rel=1e-13, abs=0)


def brute_force_components(nodes, edges) -> set[frozenset]:
    """Compute connected components by brute force."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] != component_by_node[b]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return set(component_by_node.values())


def collect_components(components_df, id_column: str) -> set[frozenset]:
    return {
        frozenset(row[1])
        for row in components_df.groupBy("component")
        .agg(collect_set(id_column))
        .collect()
    }


@pytest.mark.parametrize("edges_per_task", [10_000, 40])
def test_connected_components_of_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(150)] + [(-1, -spoke) for spoke in range(2, 80)]
    edges += [tuple(rng.sample(range(2**60, 2**60 + 120), 2)) for _ in range(60)]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges * 2), edges_per_task
    )
    assert collect_components(components_df, "node") == brute_force_components(
        itertools.chain(*edges), edges
    )


def haversine_distance_km(point_a, point_b) -> float:
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    haversine = math.sin((lat2 - lat1) / 2) ** 2
    haversine += math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(haversine, 1)))


@pytest.mark.parametrize("sites_per_cell", [16, 1])
def test_event_clusters_match_brute_force(spark, sites_per_cell):
    rng, events = random.Random(11), []

    def add_event(kind, latitude, longitude, epoch_day):
        events.append(
            (
                len(events),
                kind,
                latitude,
                longitude,
                date(1970, 1, 1) + timedelta(epoch_day),
            )
        )

    for _ in range(250):
        add_event(
            rng.choice("ab"),
            rng.uniform(-1, 1),
            rng.uniform(-1, 1),
            rng.randint(-70, 70),
        )
    for _ in range(30):
        add_event("a", rng.uniform(89.3, 90), rng.uniform(-180, 180), 0)
        add_event(
            "a", rng.uniform(0, 3), rng.choice([179.9, -179.9]), rng.randint(0, 60)
        )
    # Dense clusters about 50 km apart, so only their boundary points can link them.
    for cluster_index, _ in itertools.product(range(6), range(40)):
        add_event(
            "c",
            20 + cluster_index * 0.495 + rng.uniform(0, 0.05),
            30 + rng.uniform(0, 0.01),
            3,
        )
    for epoch_day in (0, 14, 29, 29, 29):
        add_event("d", 5.0, 5.0, epoch_day)

    edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(events, 2)
        if a[1] == b[1]
        and abs((a[4] - b[4]).days) <= 14
        and haversine_distance_km(a[2:4], b[2:4]) <= 50
    ]
    events_df = make_df(
        spark,
        "id bigint, kind string, latitude double, longitude double, date date",
        events,
    )
    clustered_df = cluster_events(events_df, "id", ["kind"], 50, 14, sites_per_cell)
    assert collect_components(clustered_df, "id") == brute_force_components(
        range(len(events)), edges
    )


POINT_SCHEMA = "id bigint, x double, y double, n int, place string, kind int"


def distance(point_a, point_b) -> float:
    categorical_penalty = sum(
        (a != b) * ((a is not None) + (b is not None))
        for a, b in zip(point_a[4:], point_b[4:])
    )
    return math.sqrt(
        sum((a - b) ** 2 for a, b in zip(point_a[1:4], point_b[1:4]))
        + categorical_penalty
    )


def make_mixed_points(count: int) -> list[tuple]:
    """Build points with outliers and nulls.

    A third are duplicates, and another sixth share those numeric values with random categories.
    """
    rng, points = random.Random(13), []
    for i in range(count):
        numeric_values = (
            rng.gauss(0, 2),
            rng.choice([rng.random()] * 30 + [1e7]),
            rng.randint(0, 2),
        )
        categories = rng.choice([None, "none", "any", *"abcdefgh"]), rng.choice(
            [None, 1, 1, 1, 2]
        )
        shared_values = (0.5, 0.5, 1)
        points.append(
            (
                i,
                *(shared_values if i % 6 < 3 else numeric_values),
                *(("a", 1) if i % 6 < 2 else categories),
            )
        )
    return points


def collect_neighbours(session, points, num_partitions: int = 3) -> list:
    points_df = make_df(session, POINT_SCHEMA, points).repartition(num_partitions)
    neighbours_df = nearest_neighbours(
        points_df, "id", ["x", "y", "n"], ["place", "kind"], 5, 6, branches=4
    )
    return sorted(neighbours_df.collect())


@pytest.mark.parametrize("count", [0, 1, 4, 700])
def test_nearest_neighbours_match_brute_force(crowded, count):
    points = make_mixed_points(count)
    neighbours_by_id = defaultdict(list)
    for row in collect_neighbours(crowded, points):
        neighbours_by_id[row.id].append(row)
    for point in points:
        expected = sorted(
            distance(point, other) for other in points if other is not point
        )[:5]
        rows = neighbours_by_id[point[0]]
        assert [row.neighbour_rank for row in rows] == list(range(1, len(expected) + 1))
        assert [row.distance for row in rows] == pytest.approx(expected)
        assert [
            distance(point, points[row.neighbour_id]) for row in rows
        ] == pytest.approx(expected)
        assert len({row.neighbour_id for row in rows} - {point[0]}) == len(expected)


def test_duplicates_and_outliers_do_not_inflate_search_radius(spark, monkeypatch):
    def place_spy(*args):
        members_df, radii_df = original_place(*args)
        captured_radii.append(radii_df)
        return members_df, radii_df

    original_place = neighbours._place
    captured_radii = []
    monkeypatch.setattr(neighbours, "_place", place_spy)
    x_expr, y_expr = (
        f"if(id % 3 = 0, 0.5, abs(hash(id, {axis})) / 2147483648D)" for axis in (0, 1)
    )
    points_df = spark.range(90_000).selectExpr(
        "id", f"if(id = 1, 1e150, {x_expr}) AS x", f"{y_expr} AS y"
    )
    neighbours_df = nearest_neighbours(points_df, "id", ["x", "y"], [], 5)
    assert captured_radii[0].filter("id % 3 = 0 AND radius > 0").isEmpty()
    assert captured_radii[0].filter("sqrt(radius) > 0.05").count() < 100
    assert neighbours_df.count() == 5 * 90_000


def test_neighbour_search_has_bounded_block_fanout(spark, monkeypatch):
    def visits_spy(block_index, searches_df):
        captured_visits.append(original_visits(block_index, searches_df))
        return captured_visits[-1]

    original_visits = neighbours._BlockIndex.visits
    captured_visits = []
    monkeypatch.setattr(neighbours._BlockIndex, "visits", visits_spy)
    axis_exprs = [f"hash(id, '{axis}') AS {axis}" for axis in "vwxyz"]
    points_df = spark.range(20_000).selectExpr("id", *axis_exprs)
    assert (
        nearest_neighbours(points_df, "id", list("vwxyz"), [], 5).count() == 5 * 20_000
    )
    assert captured_visits[-1].count() <= 3 * 20_000


def test_replicating_hot_blocks_does_not_change_neighbours(spark, monkeypatch):
    points = make_mixed_points(200)
    expected = collect_neighbours(spark, points)
    monkeypatch.setattr(neighbours, "_SAMPLE_STEP", 2)
    monkeypatch.setattr(neighbours, "_TASK_SEARCHES", 10)
    assert collect_neighbours(spark, points) == expected


def test_neighbour_tie_breaking_is_independent_of_order_and_partitioning(
    spark, crowded
):
    points = make_mixed_points(200)
    assert collect_neighbours(spark, points, 1) == collect_neighbours(
        crowded, points[::-1], 5
    )


def test_sort_key_is_not_cast_in_slice_boundary_comparisons(crowded):
    df = crowded.range(600).selectExpr("id", "string(id % 7) AS place")
    window = ordering.SlidingWindow(df, ["place"], ["id"], before=1)
    plan = get_executed_plan(
        window.add(df, lambda spec: {"last": lag("id").over(spec)})
    )
    assert "_key#" in plan and "cast(_key#" not in plan


def test_deterministic_repartition_ignores_input_order_and_partitioning(spark):
    def collect_layout(df):
        return (
            repartition_deterministically(df, ["id"], 8)
            .select("id", spark_partition_id())
            .collect()
        )

    assert collect_layout(make_skewed_df(spark)) == collect_layout(
        make_skewed_df(spark).orderBy(desc("x")).coalesce(1)
    )


def test_run_concurrently_preserves_order_and_propagates_job_group_and_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        steps = spark.range(3).count, lambda: sc.getLocalProperty("spark.jobGroup.id")
        assert run_concurrently(spark, *steps) == [3, "nightly"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
