"""Text scoring with a maximum-entropy language model trained on the whole corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The most
frequent tokens get dedicated `maxent` outputs. All others are hashed to shared outputs by their
first two bytes. A shared output's probability is divided among its tokens with add-one smoothing,
reserving one count for unseen tokens. Token counts are exact and stored in a table, so the
vocabulary size is unbounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from feverline.errors import MissingInputError
from feverline.llm import maxent
from feverline.llm.arrays import mix64, lengths_to_offsets, chunk_by_size
from feverline.llm.documents import select_texts, binary_array, raw_bytes, chunk_texts
from feverline.primitives.joins import hint_hash_join_if_fits, lookup_join
from feverline.schemas import to_ddl
from feverline.sources.files import require_no_input_overwrite
from feverline.sources.scratch import materialise_to_parquet
from feverline.sources.tables import read_parquet, write_parquet

SHARED_OUTPUTS = 256
DEDICATED_OUTPUTS = maxent.OUTPUTS - SHARED_OUTPUTS
_MAX_BROADCAST_TOKEN_BYTES = 64
_LOOKUP_BYTES = 1 << 22
_COUNTING_BYTES = 1 << 24
_SCORING_TOKENS = 1 << 13
_UPDATE_BLOCKS = 64
_DIGIT_BASE = 2.0**27
_COUNTS_SCHEMA = {"token": "string", "spelling": "int", "count": "bigint"}
_PARAMETERS_SCHEMA = {
    "total_tokens": "bigint",
    "distinct_tokens": "bigint",
    "masses": "array<double>",
    "weights": "binary",
}


@dataclass(frozen=True)
class LanguageModel:
    """A trained maximum-entropy language model.

    `counts` holds the `count` of every training `token`. `frequent` is the subset sent to tasks,
    sorted by descending count. `masses` holds each output's smoothed count.
    """

    counts: DataFrame
    total_tokens: int
    distinct_tokens: int
    frequent: pa.Table
    masses: np.ndarray
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Compute the log10 probability `score` of every text, including duplicates and null ids.

        `base_score` is the log10 probability under an add-one smoothed unigram model. `n_known` is
        how many of the `n_tokens` were seen in training. A null or empty text is scored as just its
        end token, and empty input returns an empty DataFrame. Only rare tokens are shuffled, so
        frequent words cannot become hot keys.
        """
        scored = select_texts(documents).mapInArrow(
            partial(_score_texts, self.frequent, self.masses, self.weights),
            """doc_id bigint, n_tokens bigint, log_outputs double, log_counts double,
            n_rare bigint, rare array<string>""",
        )
        partial_scores = materialise_to_parquet(
            scored.withColumn("row", monotonically_increasing_id())
        )
        rare_tokens = partial_scores.select("row", explode("rare").alias("token"))
        counts = hint_hash_join_if_fits(
            self.counts.select("token", "count"), self.distinct_tokens
        )
        rare_token_stats = (
            lookup_join(rare_tokens, counts, ["token"], "inner")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_seen"),
                _sum_of_logs(col("count") + 1).alias("log_seen"),
            )
        )
        summaries = partial_scores.drop("rare").join(rare_token_stats, "row", "left")
        n_tokens = col("n_tokens")
        log_counts = col("log_counts") + col("log_seen")
        log_total = math.log10(self.total_tokens + self.distinct_tokens + 1)
        return summaries.fillna(0, ["n_seen", "log_seen"]).select(
            "doc_id",
            "n_tokens",
            (n_tokens - col("n_rare") + col("n_seen")).alias("n_known"),
            (log_counts - n_tokens * log_total).alias("base_score"),
            (log_counts + col("log_outputs")).alias("score"),
        )

    def save(self, path: str) -> None:
        """Save the model as Parquet tables under `path`, overwriting any existing model."""
        spark = self.counts.sparkSession
        require_no_input_overwrite(spark, path, *self.counts.inputFiles()[:1])
        values = (
            self.total_tokens,
            self.distinct_tokens,
            self.masses,
            self.weights.tobytes(),
        )
        parameters = spark.createDataFrame(
            pa.table([[v] for v in values], list(_PARAMETERS_SCHEMA))
        )
        # Truncate first, so an interrupted save cannot leave old weights that load with new counts.
        write_parquet(parameters.limit(0), f"{path}/parameters")
        write_parquet(self.counts, f"{path}/counts")
        write_parquet(spark.createDataFrame(self.frequent), f"{path}/frequent")
        write_parquet(parameters, f"{path}/parameters")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by `save`."""
        parameters = read_parquet(
            spark, f"{path}/parameters", _PARAMETERS_SCHEMA
        ).first()
        if parameters is None:
            raise MissingInputError(
                f"the model at {path} was not saved completely; train it again"
            )
        total_tokens, distinct_tokens, masses, weight_bytes = parameters
        counts = read_parquet(spark, f"{path}/counts", _COUNTS_SCHEMA)
        frequent = _collect_by_frequency(
            read_parquet(spark, f"{path}/frequent", _COUNTS_SCHEMA)
        )
        weights = np.frombuffer(weight_bytes, np.float32).reshape(-1, maxent.WIDTH)
        return cls(
            counts, total_tokens, distinct_tokens, frequent, np.array(masses), weights
        )


def train_language_model(
    documents: DataFrame,
    table_rows: int = 1 << 16,
    n_rounds: int = 2,
    rate: float = 0.1,
    frequent_tokens: int = 1 << 18,
) -> LanguageModel:
    """Count all tokens, then train a weight table of `table_rows` rows in a single epoch.

    The epoch is split into `n_rounds` rounds. In each, every task runs SGD on a shard of its texts,
    and the tasks' updates are averaged (McDonald, Hall and Mann, 2010). The weights, unlike the
    counts, therefore depend on the input partitioning. At most `frequent_tokens` tokens are sent to
    tasks, ranked by count with ties broken by byte order.

    Null texts are treated as empty, and duplicate rows are counted each time. Empty input produces
    a model that treats every token as unseen.
    """
    if table_rows < 1 or table_rows % _UPDATE_BLOCKS:
        raise ValueError(
            f"the rows of the table must be a multiple of {_UPDATE_BLOCKS}"
        )
    texts = select_texts(documents)
    counts = materialise_to_parquet(
        texts.select("text")
        .mapInArrow(_count_tokens, to_ddl(_COUNTS_SCHEMA))
        .groupBy("token", "spelling")
        .agg(F.sum("count").alias("count"))
    )
    magnitude = floor(16 * log2("count")).alias("magnitude")
    aggregates = F.count("*").alias("distinct"), F.sum("count").alias("total")
    histogram = counts.groupBy("spelling", magnitude).agg(*aggregates).toArrow()
    spellings, magnitudes, distinct, totals = (
        column.to_numpy() for column in histogram.columns
    )

    # Use the histogram to find the lowest count threshold that leaves few enough tokens to collect.
    cumulative_distinct = np.cumsum(np.bincount(magnitudes, distinct)[::-1])
    is_frequent = magnitude >= int((cumulative_distinct > frequent_tokens).sum())
    is_short = octet_length("token") <= _MAX_BROADCAST_TOKEN_BYTES
    frequent = _collect_by_frequency(counts.filter(is_frequent & is_short))
    masses = _output_masses(
        np.bincount(spellings, totals + distinct, SHARED_OUTPUTS), frequent
    )

    weights = np.zeros((table_rows, maxent.WIDTH), np.float32)
    dedicated_tokens = pa.array(
        frequent["token"][:DEDICATED_OUTPUTS].to_pylist(), pa.string()
    )
    for round_index in range(n_rounds):
        shard = texts.filter(pmod(xxhash64("doc_id"), n_rounds) == round_index).select(
            "text"
        )
        update_fn = partial(
            _compute_weight_update, dedicated_tokens, masses, weights, rate
        )
        weights = weights + _mean_update(shard, update_fn, weights.shape)
    return LanguageModel(
        counts, int(totals.sum()), int(distinct.sum()), frequent, masses, weights
    )


def _sum_of_logs(count: Column) -> Column:
    """Sum the log10 of integer counts, with a result that is independent of row order.

    Each logarithm has at most 54 fractional bits, so two integers represent it exactly.
    """
    scaled = log10(count) * _DIGIT_BASE
    high = floor(scaled)
    low = floor((scaled - high) * _DIGIT_BASE)
    return (F.sum(high) + F.sum(low) / _DIGIT_BASE) / _DIGIT_BASE


def _collect_by_frequency(counts: DataFrame) -> pa.Table:
    return counts.toArrow().sort_by([("count", "descending"), ("token", "ascending")])


def _output_masses(spelling_masses: np.ndarray, frequent: pa.Table) -> np.ndarray:
    dedicated = frequent[:DEDICATED_OUTPUTS]
    masses = np.concatenate([spelling_masses + 1.0, np.zeros(DEDICATED_OUTPUTS)])
    masses[SHARED_OUTPUTS : SHARED_OUTPUTS + dedicated.num_rows] = (
        dedicated["count"].to_numpy() + 1
    )
    np.subtract.at(
        masses, dedicated["spelling"].to_numpy(), dedicated["count"].to_numpy() + 1
    )
    return masses


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the dictionary-encoded token ids and each text's token count.

    The end token is the empty string that splitting produces after a trailing space.
    """
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    encoded = pc.dictionary_encode(token_lists.flatten())
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        token_lists.value_lengths().to_numpy(),
    )


def _get_spelling_classes(tokens: pa.Array) -> np.ndarray:
    """Hash each token's first two bytes to a shared output id."""
    data, offsets = raw_bytes(tokens)
    data = np.append(data, [0, 0])
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    prefixes = data[starts] * (lengths > 0) << 8 | data[starts + 1] * (lengths > 1)
    return (mix64(prefixes) % SHARED_OUTPUTS).astype(np.int32)


def _get_output_ids(tokens: pa.Array, ranks: np.ndarray) -> np.ndarray:
    has_dedicated_output = (ranks >= 0) & (ranks < DEDICATED_OUTPUTS)
    return np.where(
        has_dedicated_output, SHARED_OUTPUTS + ranks, _get_spelling_classes(tokens)
    )


def _lookup_ranks(tokens: pa.Array, ranked_tokens: pa.Array) -> np.ndarray:
    """Return the index of each distinct token in `ranked_tokens`, or -1 if it is absent."""
    indices = pc.index_in(ranked_tokens, tokens)
    ranks = np.full(len(tokens), -1)
    ranks[indices.drop_null().to_numpy()] = pc.indices_nonzero(
        indices.is_valid()
    ).to_numpy()
    return ranks


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _COUNTING_BYTES):
            tokens, token_ids, _ = _tokenize(batch["text"][chunk])
            yield pa.record_batch(
                {
                    "token": tokens,
                    "spelling": _get_spelling_classes(tokens),
                    "count": np.bincount(token_ids),
                }
            )


def _compute_weight_update(
    own_tokens: pa.Array,
    masses: np.ndarray,
    weights: np.ndarray,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield its weight update in blocks, along with its token count."""
    trainer = maxent.SGDTrainer(weights, maxent.log_priors(masses), rate)
    n_tokens = 0
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            tokens, token_ids, lengths = _tokenize(batch["text"][chunk])
            outputs = _get_output_ids(tokens, _lookup_ranks(tokens, own_tokens))[
                token_ids
            ]
            for decisions in maxent.iter_decision_batches(
                outputs, lengths, len(weights)
            ):
                trainer.learn(decisions)
            n_tokens += len(outputs)
    if n_tokens:
        update = (
            (trainer.weights - weights).astype(np.float16).reshape(_UPDATE_BLOCKS, -1)
        )
        yield _build_update_batch(
            np.arange(_UPDATE_BLOCKS), np.full(_UPDATE_BLOCKS, n_tokens), update
        )


def _build_update_batch(
    block_ids: np.ndarray, token_counts: np.ndarray, updates: np.ndarray
) -> pa.RecordBatch:
    update_bytes = binary_array(
        updates, np.arange(len(block_ids) + 1) * updates[0].nbytes
    )
    return pa.record_batch(
        {"block": block_ids, "tokens": token_counts, "update": update_bytes}
    )


def _average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums, token_counts = {}, {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        block_id, update = row["block"], np.frombuffer(row["update"], np.float16)
        sums[block_id] = sums.get(block_id, 0) + row["tokens"] * update.astype(
            np.float64
        )
        token_counts[block_id] = token_counts.get(block_id, 0) + row["tokens"]
    if sums:
        means = np.array(
            [sums[block_id] / token_counts[block_id] for block_id in sums], np.float32
        )
        yield _build_update_batch(
            np.array(list(sums)), np.array(list(token_counts.values())), means
        )


def _mean_update(texts: DataFrame, update_fn, shape: tuple[int, int]) -> np.ndarray:
    """Average the tasks' updates, weighted by token count. Blocks are aggregated on executors."""
    schema = "block bigint, tokens bigint, update binary"
    updates = texts.mapInArrow(update_fn, schema).repartition("block")
    means = updates.mapInArrow(_average_blocks, schema).toArrow().sort_by("block")
    update_bytes = b"".join(means["update"].to_pylist())
    return (
        np.frombuffer(update_bytes, np.float32).reshape(shape)
        if update_bytes
        else np.float32(0)
    )


def _score_texts(
    frequent: pa.Table,
    masses: np.ndarray,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial score and its rare tokens, whose counts are joined in later."""
    scorer = maxent.Scorer(weights, maxent.log_priors(masses))
    log_masses = np.log10(masses.clip(min=1))
    ranked_tokens = frequent["token"].combine_chunks()
    log_counts = np.append(np.log10(frequent["count"].to_numpy() + 1), 0)
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _LOOKUP_BYTES):
            tokens, token_ids, lengths = _tokenize(batch["text"][chunk])
            ranks, offsets = _lookup_ranks(tokens, ranked_tokens), lengths_to_offsets(
                lengths
            )
            outputs = _get_output_ids(tokens, ranks)[token_ids]
            log_probs = [
                scorer.log_probabilities(decisions)
                for text_slice in chunk_by_size(lengths, _SCORING_TOKENS)
                for decisions in maxent.iter_decision_batches(
                    outputs[offsets[text_slice.start] : offsets[text_slice.stop]],
                    lengths[text_slice],
                    len(weights),
                )
            ]
            log_outputs = np.concatenate(log_probs) / math.log(10) - log_masses[outputs]
            rare_indices = np.flatnonzero((ranks < 0)[token_ids])
            rare_offsets = np.searchsorted(rare_indices, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "n_tokens": np.diff(offsets),
                    "log_outputs": np.add.reduceat(log_outputs, offsets[:-1]),
                    "log_counts": np.add.reduceat(
                        log_counts[ranks][token_ids], offsets[:-1]
                    ),
                    "n_rare": np.diff(rare_offsets),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, tokens.take(token_ids[rare_indices])
                    ),
                }
            )
