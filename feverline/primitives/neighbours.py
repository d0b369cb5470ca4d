"""Exact nearest neighbours over numeric and one-hot encoded columns, without comparing all pairs.

A one-hot column adds a fixed penalty to a squared distance: 0 for equal values, 1 if exactly one is
null, and 2 otherwise. A row's neighbours therefore lie in a few candidate *pools* (rows with the
same value, a null value or any value) and are among the numerically nearest in each.

Each pool is sorted along a Z-order curve. Adjacent rows on the curve give a search radius that is
guaranteed to contain a row's neighbours. Large pools are split into blocks and indexed by a tree of
bounding boxes (a packed R-tree; Kamel and Faloutsos, CIKM 1993). Each query row traverses the tree,
with one join per level, to reach only the blocks that intersect its radius. Small pools are hashed
into shared blocks. Each block is then searched within a task, so only one row per query and block,
plus its top candidates, is shuffled.

Internally, a row consists of its `id`, numeric axes `x0`, `x1`, ... and categories `c0`, ...
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    expr,
    inline,
    isnull,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from feverline.primitives.block_search import search_block
from feverline.primitives.concurrency import run_concurrently
from feverline.primitives.joins import lookup_join
from feverline.primitives.ordering import top_n_per_group
from feverline.sources.scratch import checkpoint, materialise_to_parquet

LEAF_ROWS = 32
BRANCHING_FACTOR = 40
# Number of members on each side of a row on the Z-order curve used to set its initial radius.
_CURVE_REACH = 64
# A block is searched by multiple tasks if its query count, estimated by sampling, exceeds this.
_TASK_SEARCHES = 1 << 17
_SAMPLE_STEP = 64


@dataclass(frozen=True)
class _FeatureSpace:
    """Feature column names, and SQL for the squared distance from a row to a bounding box.

    The SQL sums the same terms in the same order as the row-to-row distance, so floating-point
    rounding never makes a box appear farther away than a row inside it.
    """

    axes: Sequence[str]
    categories: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return ["id", *self.axes, *self.categories]

    @property
    def to_box(self) -> str:
        deltas = [f"greatest(low_{x} - {x}, {x} - high_{x}, 0D)" for x in self.axes]
        # Use pow: with multiplication, a few levels generate a method too long for the JVM to compile.
        return " + ".join(f"pow({delta}, 2)" for delta in deltas)


def nearest_neighbours(
    rows: DataFrame,
    id_column: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    k: int,
    leaf_rows: int = LEAF_ROWS,
    branches: int = BRANCHING_FACTOR,
) -> DataFrame:
    """Find up to `k` nearest neighbours of each row by Euclidean distance, excluding itself.

    Returns the id, `neighbour_rank`, the id prefixed with `neighbour_`, and `distance`. Ids must be
    unique and numeric columns finite. Tie-breaking depends only on the set of rows, not on their
    order or partitioning. A block has `leaf_rows * branches**2` members.
    """
    axes = [f"x{i}" for i in range(len(numeric_cols))]
    space = _FeatureSpace(axes, [f"c{i}" for i in range(len(categorical_cols))])
    double_cols = [col(name).cast("double") for name in numeric_cols]
    points = checkpoint(
        rows.select(id_column, *double_cols, *categorical_cols).toDF(*space.columns)
    )
    pools, curve = _build_pools_and_z_order(points, space)
    members, radii = _place(points, pools, curve, space, k)
    block_index, radii = run_concurrently(
        rows.sparkSession,
        lambda: _BlockIndex(members, space, leaf_rows * branches**2, branches),
        lambda: checkpoint(radii),
    )
    queries = radii.select("*", pools).where("penalty <= radius").drop("member")

    def search(block: pa.Table, block_queries: pa.Table) -> pa.Table:
        return search_block(
            block, block_queries, space.axes, space.categories, k, leaf_rows
        )

    pair_schema = points.selectExpr(
        "id", "id AS other_id", "0D AS squared"
    ).schema.toNullable()
    rank = dense_rank().over(Window.partitionBy("id").orderBy("squared", "other_id"))
    return (
        block_index.meet(queries)
        .applyInArrow(search, pair_schema)
        .select("id", rank.alias("rank"), "other_id", sqrt("squared"))
        .where(col("rank") <= k)
        .distinct()
        .toDF(id_column, "neighbour_rank", f"neighbour_{id_column}", "distance")
    )


def _build_pools_and_z_order(
    points: DataFrame, space: _FeatureSpace
) -> tuple[Column, Column]:
    """Build the `_explode_pools` expression and a `_z_order` key scaled to percentiles 1 to 99."""
    percentiles = [percentile_approx(x, [0.01, 0.99], 1000) for x in space.axes]
    ranges, has_nulls = points.agg(
        array(*[coalesce(bounds, lit([0.0, 0.0])) for bounds in percentiles]),
        array(*[bool_or(isnull(c)) for c in space.categories]),
    ).first()
    return _explode_pools(space, has_nulls), _z_order(space, *zip(*ranges))


def _explode_pools(space: _FeatureSpace, has_nulls: Sequence[bool]) -> Column:
    """Explode a row into one row per `pool` it searches, with its `penalty` and `member` flag."""
    choices = []
    for c, nullable in zip(space.categories, has_nulls):
        same_value = (f"coalesce('=' || string({c}), 'none')", "0", True)
        any_value = ("'any'", f"if(isnull({c}), 1, 2)", True)
        null_value = ("'none'", f"if(isnull({c}), NULL, 1)", False)
        choices.append(
            [same_value, any_value, null_value] if nullable else [same_value, any_value]
        )

    pools = []
    for combination in itertools.product([("''", "0", True)], *choices):
        keys, penalties, memberships = zip(*combination)
        pool = expr(f"xxhash64({', '.join(keys)})").alias("pool")
        penalty = expr(" + ".join(penalties)).alias("penalty")
        pools.append(struct(pool, penalty, lit(all(memberships)).alias("member")))
    return inline(array(*pools))


def _z_order(
    space: _FeatureSpace, lows: Sequence[float], highs: Sequence[float]
) -> Column:
    """Build a locality-preserving sort key by interleaving the bits of quantised coordinates.

    The grid extends far beyond `lows` and `highs`. Values outside it are clipped to its boundary,
    so that one extreme outlier cannot collapse all other values into a single cell.
    """
    origin = np.array(lows)
    width = 2.0**16 * (max(np.subtract(highs, lows)) or 1.0)

    def interleave(*axes: pa.Array) -> pa.Array:
        normalised = np.nan_to_num((np.column_stack(axes) - origin) / width + 0.5).clip(
            0, 1
        )
        quantised = (normalised * (2**48 - 1)).astype(">u8")
        bits = np.unpackbits(quantised[:, :, None].view(np.uint8)[:, :, 2:], axis=2)
        keys = np.packbits(bits.transpose(0, 2, 1).reshape(len(quantised), -1), axis=1)
        return pa.array(map(bytes, keys), pa.binary())

    return arrow_udf(interleave, "binary")(*space.axes)


def _place(
    points: DataFrame, pools: Column, curve: Column, space: _FeatureSpace, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return all pool members in Z-order, and each row with its squared search `radius`."""
    hot_coords = points.groupBy(*space.axes).count().where(col("count") > k + 1)
    points = points.withColumn("curve", curve)
    if hot_coords.isEmpty():
        scanned_df = bounds = checkpoint(
            _scan_z_order(points.select("*", pools), space, k)
        )
    else:
        capped_df, zero_reach_df = _cap_duplicate_points(
            checkpoint(points), materialise_to_parquet(hot_coords), pools, space, k
        )
        scanned_df = checkpoint(_scan_z_order(capped_df, space, k))
        bounds = scanned_df.unionByName(zero_reach_df, allowMissingColumns=True)
    radii = bounds.groupBy(*space.columns).agg(expr("min(reach + penalty) AS radius"))
    return scanned_df.where("member"), radii


def _cap_duplicate_points(
    points: DataFrame,
    hot_coords: DataFrame,
    pools: Column,
    space: _FeatureSpace,
    k: int,
) -> tuple[DataFrame, DataFrame]:
    """Return pools capped at k + 1 members per position, and the rows whose position hits the cap.

    No query needs more members, and excess duplicates would fill leaves that every nearby query
    must scan. Rows at a capped position have a `reach` of 0 in that pool.
    """
    regular_df, hot_df = (
        lookup_join(points, hot_coords, space.axes, how).select("*", pools)
        for how in ("left_anti", "left_semi")
    )
    position_keys = ["pool", *space.axes]
    top_members = checkpoint(
        top_n_per_group(hot_df.where("member"), position_keys, ["id"], k + 1, "copy")
    )
    capped_df = regular_df.unionByName(top_members.drop("copy")).unionByName(
        hot_df.where("NOT member")
    )
    zero_reach_df = lookup_join(
        hot_df,
        top_members.where(col("copy") > k).select(position_keys),
        position_keys,
        "left_semi",
    )
    return capped_df, zero_reach_df.withColumn("reach", lit(0.0))


def _scan_z_order(pooled_df: DataFrame, space: _FeatureSpace, k: int) -> DataFrame:
    """Range-partition the pools along the Z-order curve and scan each partition in order.

    Adds `stretch` (the partition id), `passed` (the number of preceding members in the partition)
    and `reach` (a squared radius, excluding penalties, that contains k + 1 members of the row's
    pool). `reach` is infinite if the scan window contains too few members.
    """
    axes = list(space.axes)
    half_window = max(_CURVE_REACH, k + 1)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        member_offset = 0
        for batch in batches:
            is_member = batch["member"].to_numpy(zero_copy_only=False)
            member_idx = np.cumsum(is_member) - is_member

            def get_windows(name: str, padding: float) -> tuple[np.ndarray, np.ndarray]:
                values = batch[name].to_numpy()
                members = np.pad(
                    values[is_member], half_window, constant_values=padding
                )
                windows = np.lib.stride_tricks.sliding_window_view(
                    members, 2 * half_window
                )
                return windows[member_idx], values[:, None]

            sq_dist = sum(np.subtract(*get_windows(x, np.inf)) ** 2 for x in axes)
            sq_dist[np.not_equal(*get_windows("pool", 0))] = np.inf
            kth_sq_dist = np.partition(sq_dist, k, axis=1)[:, k]
            batch = batch.append_column("passed", pa.array(member_offset + member_idx))
            yield batch.append_column("reach", pa.array(kth_sq_dist))
            member_offset += is_member.sum()

    sort_keys = ["pool", "curve", "id"]
    valid_df = pooled_df.where("penalty IS NOT NULL")
    sorted_df = (
        valid_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("curve")
    )
    schema = sorted_df.selectExpr("*", "0L AS passed", "0D AS reach").schema
    return sorted_df.mapInArrow(scan_partition, schema).withColumn(
        "stretch", spark_partition_id()
    )


class _BlockIndex:
    """Spatial index that groups pool members into bounded blocks and routes queries to them."""

    def __init__(
        self, members: DataFrame, space: _FeatureSpace, block_rows: int, branches: int
    ) -> None:
        def build_bbox_aggs(low_prefix: str, high_prefix: str) -> list[Column]:
            lows = [F.min(low_prefix + x).alias(f"low_{x}") for x in space.axes]
            return lows + [
                F.max(high_prefix + x).alias(f"high_{x}") for x in space.axes
            ]

        member_count, max_offset = (
            members.agg(count("*"), F.max("passed")).fillna(0).first()
        )
        pool_sizes = members.groupBy("pool").count()
        self._space = space
        self._count = member_count // block_rows + 1
        self._large = materialise_to_parquet(
            pool_sizes.where(col("count") > block_rows // branches)
        )
        self._shared = -1 - pmod("pool", lit(self._count))
        range_block_id = expr(
            f"stretch * {max_offset // block_rows + 1}L + passed div {block_rows}"
        )
        block_id = (
            when(isnull("count"), self._shared).otherwise(range_block_id).alias("node")
        )
        self._members = lookup_join(members, self._large, ["pool"]).select(
            *space.columns, "pool", "passed", block_id
        )

        max_pool_size = member_count // 2 ** len(space.categories)
        parent = expr(f"node div {branches}")
        levels = [
            materialise_to_parquet(
                self._members.where("node >= 0")
                .groupBy("pool", "node")
                .agg(*build_bbox_aggs("", ""))
            )
        ]
        while block_rows * branches ** len(levels) < max_pool_size:
            parents = levels[-1].groupBy("pool", parent.alias("node"))
            levels.append(
                materialise_to_parquet(parents.agg(*build_bbox_aggs("low_", "high_")))
            )
        top_level = levels.pop().withColumn("parent", lit(0).cast("long"))
        self._levels = [
            top_level,
            *[nodes.withColumn("parent", parent) for nodes in reversed(levels)],
        ]

    def visits(self, queries: DataFrame) -> DataFrame:
        """Pair each query with the id (`node`) of every block that may contain a neighbour."""
        intersects_box = expr(f"{self._space.to_box} + penalty <= radius")
        frontier = queries.withColumn("node", lit(0).cast("long"))
        for nodes in self._levels:
            parents = frontier.withColumnRenamed("node", "parent")
            children = lookup_join(
                parents, nodes, ["pool", "parent"], "inner", intersects_box
            )
            frontier = children.select(*queries.columns, "node")
        small_pool_queries = lookup_join(queries, self._large, ["pool"], "left_anti")
        return frontier.unionByName(small_pool_queries.withColumn("node", self._shared))

    def meet(self, queries: DataFrame) -> PandasCogroupedOps:
        """Cogroup each block's members with its queries from `visits`, salting hot blocks."""
        sample = queries.where(pmod(xxhash64("id"), lit(_SAMPLE_STEP)) == 0)
        required_replicas = ceil(count("*") * _SAMPLE_STEP / _TASK_SEARCHES).alias(
            "copies"
        )
        hot_blocks = materialise_to_parquet(
            self.visits(sample)
            .groupBy("node")
            .agg(required_replicas)
            .where("copies > 1")
        )
        num_replicas = coalesce("copies", lit(1))
        # The search is CPU-heavy for its input size, so use more tasks than Spark would choose.
        num_cores = queries.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(self._count // 2, min(2 * num_cores, 2 * self._count))

        def group_by_block(df: DataFrame, salt: Column) -> GroupedData:
            # Both sides share lineage, so alias the columns to avoid ambiguous references.
            columns = [col(name).alias(name) for name in df.columns]
            salted_df = lookup_join(df, hot_blocks, ["node"]).select(
                *columns, salt.alias("copy")
            )
            return salted_df.repartition(num_partitions, "node", "copy").groupBy(
                "node", "copy"
            )

        members = group_by_block(
            self._members, explode(sequence(lit(0), num_replicas - 1))
        )
        return members.cogroup(
            group_by_block(self.visits(queries), pmod(F.hash("id"), num_replicas))
        )
