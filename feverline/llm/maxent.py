"""Numerical routines for a hashed maximum-entropy model with a class-factored softmax.

Implements the model from Mikolov et al., "Strategies for Training Large Scale Neural Network
Language Models" (ASRU 2011), without the hidden layer. An output is predicted in two decisions: its
class, then the member of that class. Each context feature is hashed, together with the decision, to
a row of weights with one entry per choice. Each token therefore accesses only a few rows,
regardless of the table size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from feverline.llm.arrays import mix64, lengths_to_offsets, find_runs

# The number of classes, and also the number of outputs per class.
WIDTH = 32
OUTPUTS = WIDTH * WIDTH
# Lags of the context tokens in each feature: a bigram, a trigram and two skip-grams.
TEMPLATES = ((1,), (1, 2), (2,), (3,))
_BATCH_TOKENS = 1024
_BATCH_DECISIONS = 2 * _BATCH_TOKENS
_MAX_LOGIT = 60.0
_MAX_WEIGHT = _MAX_LOGIT / len(TEMPLATES)
_PAIRS = WIDTH // 2
_ROW = np.dtype((np.void, WIDTH * np.float32().itemsize))


class Decisions(NamedTuple):
    """Two decisions per token. Node 0 selects a class, and node `1 + c` a member of class `c`."""

    nodes: np.ndarray
    choices: np.ndarray
    rows: np.ndarray


def log_priors(masses: np.ndarray) -> np.ndarray:
    """Compute fixed per-node logits so zero weights give probabilities proportional to `masses`."""
    member_masses = masses.reshape(WIDTH, WIDTH)
    node_masses = np.vstack([member_masses.sum(axis=1), member_masses])
    probabilities = node_masses / node_masses.sum(axis=1, keepdims=True).clip(min=1)
    return np.log(probabilities.clip(min=np.exp(-_MAX_LOGIT))).astype(np.float32)


def iter_decision_batches(
    outputs: np.ndarray, lengths: np.ndarray, table_rows: int
) -> Iterator[Decisions]:
    """Yield decision batches for the concatenated output ids of texts with the given `lengths`.

    Each template hashes into its own table region, so rare trigrams cannot collide with bigrams.
    """
    classes = outputs // WIDTH
    nodes = np.stack([np.zeros_like(classes), 1 + classes])
    choices = np.stack([classes, outputs - classes * WIDTH])
    starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    lagged_outputs = [outputs]
    for _ in range(max(map(max, TEMPLATES))):
        lagged_outputs.append(np.roll(lagged_outputs[-1], 1))
        lagged_outputs[-1][starts] = OUTPUTS
    region = table_rows // len(TEMPLATES)
    rows = np.empty((len(TEMPLATES), *nodes.shape), np.int64)
    for template_index, (first_lag, *other_lags) in enumerate(TEMPLATES):
        context = lagged_outputs[first_lag]
        for lag in other_lags:
            context = context * (OUTPUTS + 1) + lagged_outputs[lag]
        features = context * (WIDTH + 1) + nodes
        row_offsets = (
            _hash_to_rows(features, region)
            if other_lags
            else _unigram_rows(region).take(features)
        )
        np.add(row_offsets, template_index * region, out=rows[template_index])
    for start in range(0, len(outputs), _BATCH_TOKENS):
        token_slice = slice(start, start + _BATCH_TOKENS)
        batch_rows = rows[:, :, token_slice].reshape(len(TEMPLATES), -1)
        yield Decisions(
            nodes[:, token_slice].ravel(), choices[:, token_slice].ravel(), batch_rows
        )


def _hash_to_rows(features: np.ndarray, region: int) -> np.ndarray:
    """Hash each feature to a row index in `[0, region)`."""
    return ((mix64(features) >> 32) * region >> 32).view(np.int64)


@lru_cache(maxsize=1)
def _unigram_rows(region: int) -> np.ndarray:
    """Precompute `_hash_to_rows` for all single-token features, which are few enough to cache."""
    return _hash_to_rows(np.arange((OUTPUTS + 1) * (WIDTH + 1)), region)


def _flat_choice_indices(batch: Decisions) -> np.ndarray:
    """Return the index of each decision's choice in a flattened (decisions, WIDTH) array."""
    return np.arange(0, len(batch.choices) * WIDTH, WIDTH) + batch.choices


def _allocate_aligned_rows(n_rows: int) -> np.ndarray:
    """Allocate rows of ones, aligned so that each spans as few cache lines as possible."""
    buffer = np.ones((n_rows + 1) * WIDTH, np.float32)
    start = -buffer.ctypes.data % _ROW.itemsize // buffer.itemsize
    return buffer[start : start + n_rows * WIDTH].reshape(n_rows, WIDTH)


class Scorer:
    """Scores tokens using exponentiated weights, so softmax numerators need only multiplication.

    The same buffers are reused for every batch, which keeps them in the CPU cache.
    """

    def __init__(self, weights: np.ndarray, prior_logits: np.ndarray) -> None:
        # The last row is a dummy row for discarded writes. No feature maps to it.
        self._factors = _allocate_aligned_rows(len(weights) + 1)
        np.exp(weights.clip(-_MAX_WEIGHT, _MAX_WEIGHT), out=self._factors[:-1])
        self._shares = np.exp(prior_logits)
        self._products, self._taken = np.split(
            _allocate_aligned_rows(2 * _BATCH_DECISIONS), 2
        )

    def log_probabilities(self, batch: Decisions) -> np.ndarray:
        """Return the natural log probability of each token's output."""
        numerators, normalizers = self._odds(batch)
        choice_probs = numerators.take(_flat_choice_indices(batch)) / normalizers
        return (
            np.log(choice_probs.astype(np.float64).clip(min=1e-300))
            .reshape(2, -1)
            .sum(axis=0)
        )

    def _odds(self, batch: Decisions) -> tuple[np.ndarray, np.ndarray]:
        """Return the softmax numerators and their sum for each decision."""
        numerators = self._shares.take(
            batch.nodes, 0, self._products[: len(batch.nodes)], "clip"
        )
        for rows in batch.rows:
            numerators *= self._take(rows)
        return numerators, np.einsum("ij->i", numerators)

    def _take(self, rows: np.ndarray) -> np.ndarray:
        return self._factors.take(rows, 0, self._taken[: len(rows)], "clip")


class SGDTrainer(Scorer):
    """Trains a copy of the given weights by stochastic gradient ascent on the likelihood.

    A gradient step of `d` multiplies an exponentiated weight by `1 + d`, a much cheaper first-order
    approximation of `exp(d)`. Step sizes are chosen so that `d` lies strictly between -1 and 1.
    """

    def __init__(
        self, weights: np.ndarray, prior_logits: np.ndarray, rate: float
    ) -> None:
        super().__init__(weights, prior_logits)
        self._rate = rate
        self._visits = np.zeros(len(weights), np.uint32)
        self._first_visits = np.zeros(len(weights), np.int16)
        self._changes = _allocate_aligned_rows(_BATCH_DECISIONS)
        self._columns = np.tile(np.arange(_PAIRS), _BATCH_DECISIONS)

    @property
    def weights(self) -> np.ndarray:
        """The current weights, including all updates so far."""
        return np.log(
            self._factors[:-1].clip(math.exp(-_MAX_WEIGHT), math.exp(_MAX_WEIGHT))
        )

    def learn(self, batch: Decisions) -> None:
        """Take one gradient step. A row's step size decays with its total and in-batch visits."""
        previous_visits = self._visits.take(batch.rows)
        np.add.at(self._visits, batch.rows.ravel(), np.uint32(1))
        visits = self._visits.take(batch.rows)
        batch_visits = (visits - previous_visits).astype(np.float32)
        step_sizes = 1 / (
            1 / self._rate + np.sqrt(visits.astype(np.float32)) / 2 + batch_visits
        )
        # The gradient is `-errors / normalizers`. Dividing the step sizes instead saves a pass.
        errors, normalizers = self._odds(batch)
        errors.ravel()[_flat_choice_indices(batch)] -= normalizers
        step_sizes /= -normalizers
        # Update in reverse order, as the most recently read rows are the most likely to be cached.
        for rows, row_step_sizes in zip(batch.rows[::-1], step_sizes[::-1]):
            self._update(rows, errors, row_step_sizes)

    def _update(
        self, rows: np.ndarray, errors: np.ndarray, step_sizes: np.ndarray
    ) -> None:
        """Update each row's first occurrence with a whole-row write, and scatter-add duplicates."""
        positions = np.arange(len(rows), dtype=np.int16)
        self._first_visits[rows] = len(rows)
        np.minimum.at(self._first_visits, rows, positions)
        [duplicates] = (self._first_visits.take(rows) != positions).nonzero()
        target_rows = rows.copy()
        target_rows[duplicates] = len(self._factors) - 1

        factors = self._take(rows)
        deltas = np.multiply(factors, errors, out=self._changes[: len(rows)])
        deltas *= step_sizes[:, None]
        factors += deltas
        self._factors.view(_ROW).ravel()[target_rows] = factors.view(_ROW).ravel()

        # Scatter-add costs the same for a complex number as for a float, so add weights in pairs.
        pairs = self._factors.view(np.complex64).ravel()
        pair_indices = (rows.take(duplicates) * _PAIRS).repeat(_PAIRS)
        pair_indices += self._columns[: len(pair_indices)]
        deltas = deltas.take(duplicates, 0, factors[: len(duplicates)], "clip")
        np.add.at(pairs, pair_indices, deltas.view(np.complex64).ravel())
