"""Vectorised batch scoring for a fitted random forest, without tree traversal.

Spark's built-in scoring does a sparse vector lookup at every node a row visits in every tree. Here
each leaf is a bit, and a split that sends a row right clears the bits of its left subtree. The
first remaining bit in each tree is the row's exit leaf (QuickScorer; Lucchese et al., SIGIR 2015).
All splits on a numeric feature reduce to one bitmask, and inactive one-hot indicators cost nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from feverline.sources.scratch import create_temp_path

_BITS = 32
_ALL_BITS = (1 << _BITS) - 1
# Rows are scored in chunks of about this many words, so that each chunk fits in the CPU cache.
_CHUNK_WORDS = 1 << 16


class ForestScorer:
    """Bitvector scorer for a forest with `num_numeric` numeric features followed by indicators."""

    def __init__(
        self,
        spark: SparkSession,
        forest: RandomForestClassificationModel,
        num_numeric: int,
    ) -> None:
        self._votes, self._roots, splits = _read_trees(spark, forest)
        self._words = len(self._votes) // _BITS
        self._numeric = []
        for feature_index in range(num_numeric):
            thresholds = np.unique(
                [threshold for threshold, _, _ in splits[feature_index]]
            )
            masks = np.full((len(thresholds) + 1, self._words), _ALL_BITS, np.uint32)
            for threshold, word_index, mask in splits[feature_index]:
                masks[np.searchsorted(thresholds, threshold) + 1, word_index] &= mask
            self._numeric.append((thresholds, np.bitwise_and.accumulate(masks)))

        # Indicators range from 0 to 1 in training, so every split sends 0 left and 1 right.
        merged_masks = defaultdict(lambda: _ALL_BITS)
        for feature_index in range(num_numeric, forest.numFeatures):
            for _, word_index, mask in splits[feature_index]:
                merged_masks[feature_index - num_numeric, word_index] &= mask
        indicator_ids, self._mask_words = (
            np.array(list(merged_masks), np.intp).reshape(-1, 2).T
        )
        self._edges = np.searchsorted(
            indicator_ids, np.arange(-1, forest.numFeatures - num_numeric + 1)
        )
        self._masks = np.array(list(merged_masks.values()), np.uint32)

    def probabilities(
        self, numeric: Sequence[np.ndarray], indicators: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return P(class 1) from columns of numeric values and indicator indices (-1 for none)."""
        num_rows = len(indicators[0])
        chunk_size = _CHUNK_WORDS // self._words + 1
        probabilities = np.empty(num_rows)
        for start in range(0, num_rows, chunk_size):
            chunk = slice(start, start + chunk_size)
            leaves = self._leaves(
                [x[chunk] for x in numeric], [x[chunk] for x in indicators]
            )
            normal_votes, surge_votes = self._votes.take(leaves.T, axis=0).sum(axis=0).T
            probabilities[chunk] = surge_votes / (normal_votes + surge_votes)
        return probabilities

    def _leaves(
        self, numeric: Sequence[np.ndarray], indicators: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the exit leaf index for each row and tree."""
        leaf_bits = np.full((len(indicators[0]), self._words), _ALL_BITS, np.uint32)
        for values, (thresholds, masks) in zip(numeric, self._numeric):
            leaf_bits &= masks.take(np.searchsorted(thresholds, values), axis=0)
        row_offsets = np.arange(0, leaf_bits.size, self._words)
        leaf_bits = leaf_bits.ravel()
        for active_ids in indicators:
            ends = self._edges[active_ids + 2]
            sizes = ends - self._edges[active_ids + 1]
            mask_indices = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(
                sizes.sum()
            )
            leaf_bits[
                np.repeat(row_offsets, sizes) + self._mask_words[mask_indices]
            ] &= self._masks[mask_indices]

        word_indices = (row_offsets[:, None] + self._roots).ravel()
        pending = np.flatnonzero(leaf_bits.take(word_indices) == 0)
        while len(pending):
            word_indices[pending] = next_indices = word_indices.take(pending) + 1
            pending = pending.compress(leaf_bits.take(next_indices) == 0)
        words = leaf_bits.take(word_indices)
        # The lowest set bit is a power of two, so its float32 exponent gives the bit index.
        bit_indices = ((words & -words).astype(np.float32).view(np.int32) >> 23) - 127
        return (word_indices * _BITS + bit_indices).reshape(
            len(row_offsets), -1
        ) - row_offsets[:, None] * _BITS


def _read_trees(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> tuple[np.ndarray, np.ndarray, dict[int, list[tuple[float, int, int]]]]:
    """Return the class probabilities per leaf, word offset per tree and splits per feature.

    Splits are (threshold, word index, mask) tuples. The forest's size bounds all three results.
    """
    path = create_temp_path(spark, "forest")
    forest.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    split_fields = "split.featureIndex", "split.leftCategoriesOrThreshold"
    nodes = nodes.select(
        "treeID", "id", "impurityStats", "leftChild", "rightChild", *split_fields
    )
    nodes_by_id = {
        node[:2]: node[2:] for node in zip(*nodes.toArrow().to_pydict().values())
    }
    votes = []
    tree_offsets = []
    splits = defaultdict(list)

    def visit(tree_id: int, node_id: int) -> None:
        weights, left, right, feature_index, thresholds = nodes_by_id[tree_id, node_id]
        if left < 0:
            votes.append([weight / (sum(weights) or 1) for weight in weights])
            return
        first_leaf = len(votes)
        visit(tree_id, left)
        left_bits = (1 << len(votes) - first_leaf) - 1 << first_leaf % _BITS
        for word_index in range(first_leaf // _BITS, (len(votes) - 1) // _BITS + 1):
            splits[feature_index].append(
                (thresholds[0], word_index, ~left_bits & _ALL_BITS)
            )
            left_bits >>= _BITS
        visit(tree_id, right)

    for tree_id in range(forest.getNumTrees):
        tree_offsets.append(len(votes) // _BITS)
        visit(tree_id, 0)
        votes.extend([[0.0, 0.0]] * (-len(votes) % _BITS))
    return np.array(votes), np.array(tree_offsets), splits
