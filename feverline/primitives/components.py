"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    struct,
)

from feverline.functions.numbers import seeded_hash
from feverline.primitives.joins import lookup_join
from feverline.sources.scratch import checkpoint

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`.

    A component is identified by one of its nodes. Each iteration merges every node into the node
    with the lowest hash in its neighbourhood. This shrinks any graph by a constant fraction, so
    even a long chain needs only O(log n) iterations. Once at most `edges_per_task` edges remain,
    they are processed in a single task.
    """
    edges = checkpoint(_distinct_edges(edges))
    leader_mappings: list[DataFrame] = []
    while edges.count() > edges_per_task:
        leaders = checkpoint(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = edges.withColumn(endpoint, col("leader")).drop("leader")
        edges = checkpoint(_distinct_edges(edges))

    labels = _label_small_graph(edges)
    for leaders in reversed(leader_mappings):
        labelled_df = lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        labels = labelled_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
        labels = checkpoint(labels)
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.where("a != b").select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    candidates = [
        struct(
            seeded_hash(seed, "leader", endpoint).alias("draw"),
            col(endpoint).alias("leader"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*candidates).alias("ticket")
        )
        .groupBy("node")
        .agg(min_by("ticket.leader", "ticket.draw").alias("leader"))
    )


def _label_small_graph(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        endpoints = np.concatenate(
            [np.empty((0, 2), np.int64), *(b.to_numpy() for b in batches)]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        endpoints = endpoints.reshape(-1, 2)
        root = np.arange(len(nodes))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
        yield pd.DataFrame({"node": nodes, "component": nodes[root]})

    return edges.coalesce(1).mapInPandas(union_find, "node bigint, component bigint")
