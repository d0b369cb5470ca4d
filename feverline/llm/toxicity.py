"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (ACL 2012). Each feature is the square root of an
n-gram's frequency in a text, multiplied by the log ratio of its relative frequency in toxic versus
clean texts. With this scaling, uniform L2 regularization has little effect where naive Bayes is
already confident.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    posexplode,
    xxhash64,
)

from feverline.functions import ColumnOrName
from feverline.llm.arrays import (
    HashSet,
    SpanHasher,
    mix64,
    lengths_to_segment_ids,
    find_runs,
)
from feverline.llm.documents import (
    NormalizedTexts,
    select_texts,
    binary_labels,
    document_id,
    map_texts,
    chunk_texts,
)
from feverline.sources.scratch import materialise_to_parquet
from feverline.sources.tables import read_parquet, write_parquet

GRAM_LENGTHS = (3, 4, 5)
THRESHOLD = 0.5
# Each 64-bit key packs an n-gram hash with the text's index in its chunk, in this many low bits.
_TEXT_BITS = 16
_COUNTING_BYTES = 1 << 20
_SKETCHES, _SKETCHED_BYTES = 4, 64
_MAX_LOG_ODDS = 40.0
# G-test critical value: about one n-gram in 1,000 reaches it by chance.
_MIN_EVIDENCE = 10.83
_MODEL_SCHEMA = {"grams": "array<bigint>", "weights": "array<double>", "bias": "double"}


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model holding the sorted hashes of selected n-grams and their log-odds weights."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is toxic. Null or empty text uses only the bias."""
        vocabulary = HashSet(self.grams)
        weights = self.weights

        def sum_weighted_features(texts: pa.Array) -> pa.Array:
            text_indices, feature_indices, values = _extract_features(texts, vocabulary)
            sums = np.bincount(
                text_indices, weights[feature_indices] * values, len(texts)
            )
            return pa.array(sums, pa.float64())

        return 1 / (
            1 + exp(-self.bias - map_texts(sum_weighted_features, "double", text))
        )

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return `doc_id`, `score` and `predicted` (0/1) per row, keeping duplicate or null ids."""
        scored_df = documents.select(document_id(), self.probability().alias("score"))
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below the threshold, unchanged and without a shuffle."""
        return documents.filter(self.probability() < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table, overwriting any existing model."""
        model_table = pa.table({name: [value] for name, value in vars(self).items()})
        write_parquet(spark.createDataFrame(model_table), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by `save`."""
        ngrams, weights, bias = read_parquet(spark, path, _MODEL_SCHEMA).first()
        return cls(np.array(ngrams, np.int64), np.array(weights), bias)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_training_rows: int = 20_000,
    max_features: int = 1024,
    l2_penalty: float = 1.0,
) -> ToxicityModel:
    """Train on at most `max_training_rows` labelled documents, sampled by the hash of their id.

    Selects up to `max_features` n-grams most significantly associated with toxic texts, breaking
    ties by hash. N-grams associated with clean texts are excluded so that friendly words cannot
    offset an insult. `l2_penalty` is applied relative to the summed loss. Duplicates and
    near-duplicates count once. Documents with a null id, a null label or conflicting labels are
    ignored. With no toxic examples (including empty input) the model always predicts clean; with
    only toxic examples it always predicts toxic.
    """
    sampled_df = _sample_examples(
        documents, binary_labels(labels, label_col), max_training_rows
    )
    examples = _drop_near_duplicate_examples(sampled_df)
    num_examples, num_toxic = examples.agg(count("*"), count_if("label")).first()
    if num_toxic in (0, num_examples):
        return _constant_model(_MAX_LOG_ODDS if num_toxic else -_MAX_LOG_ODDS)
    ngrams, ratios = _log_count_ratios(
        examples, num_toxic, num_examples - num_toxic, max_features
    )
    if not len(ngrams):
        return _constant_model(float(np.log(num_toxic / (num_examples - num_toxic))))

    # Standardization would undo the log-count ratio scaling that the method relies on.
    classifier = LogisticRegression(
        regParam=l2_penalty / num_examples, standardization=False, maxIter=40
    )
    model = classifier.fit(_scaled_vectors(examples, HashSet(ngrams), ratios))
    return ToxicityModel(ngrams, model.coefficients.toArray() * ratios, model.intercept)


def _constant_model(bias: float) -> ToxicityModel:
    return ToxicityModel(np.empty(0, np.int64), np.empty(0), bias)


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    texts = select_texts(documents)
    sampled_labels = (
        labels.join(texts, "doc_id", "semi").orderBy(xxhash64("doc_id")).limit(limit)
    )
    labelled_df = texts.join(broadcast(sampled_labels), "doc_id")
    return labelled_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that share a label and a MinHash value with one that has a lower `doc_id`.

    Otherwise every n-gram of a heavily duplicated toxic text would appear highly predictive.
    """

    def compute_minhash(content: bytes) -> list[int]:
        hasher = SpanHasher(np.frombuffer(content.ljust(_SKETCHED_BYTES), np.uint8))
        hashes = hasher.sliding(_SKETCHED_BYTES)
        return [mix64(hashes + seed).view(np.int64).min() for seed in range(_SKETCHES)]

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_minhash, texts.cast(pa.large_binary()).to_pylist()))

    signatures_df = materialise_to_parquet(
        examples.withColumn(
            "sketch", map_texts(compute_signatures, "array<bigint>", "text")
        )
    )
    deduplicated_ids = (
        signatures_df.select(
            "doc_id", "label", posexplode("sketch").alias("seed", "hash")
        )
        .groupBy("label", "seed", "hash")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(col("count") == _SKETCHES)
    )
    return signatures_df.drop("sketch").join(
        broadcast(materialise_to_parquet(deduplicated_ids)), "doc_id", "semi"
    )


def _log_count_ratios(
    examples: DataFrame, num_toxic: int, num_clean: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `limit` toxic n-grams by G statistic, sorted by hash, and their log ratios."""
    ngram_counts = materialise_to_parquet(
        examples.mapInArrow(_count_ngrams, "gram bigint, toxic int, clean int")
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic, clean = col("toxic"), col("clean")
    toxic_total, clean_total = ngram_counts.agg(
        F.sum(toxic + 1), F.sum(clean + 1)
    ).first()
    log_ratio = log((toxic + 1) / lit(toxic_total)) - log(
        (clean + 1) / lit(clean_total)
    )
    # Use Dunning's G statistic, as chi-square overstates the significance of rare n-grams.
    per_class_log_likelihood = _log_likelihood(toxic, num_toxic) + _log_likelihood(
        clean, num_clean
    )
    g_statistic = 2 * (
        per_class_log_likelihood - _log_likelihood(toxic + clean, num_toxic + num_clean)
    )
    has_higher_toxic_rate = toxic / num_toxic > clean / num_clean
    significant_ngrams = ngram_counts.filter(
        has_higher_toxic_rate & (g_statistic >= _MIN_EVIDENCE)
    )
    top_ngrams = significant_ngrams.orderBy(g_statistic.desc(), "gram").limit(limit)
    ratio_table = (
        top_ngrams.select("gram", log_ratio.alias("ratio")).toArrow().sort_by("gram")
    )
    return ratio_table["gram"].to_numpy(), ratio_table["ratio"].to_numpy()


def _log_likelihood(doc_freq: Column, num_texts: int) -> Column:
    """Return the maximum Bernoulli log-likelihood of `doc_freq` matches in `num_texts` texts."""
    present_term, absent_term = (
        n * log(greatest(n, lit(1)) / num_texts)
        for n in (doc_freq, num_texts - doc_freq)
    )
    return present_term + absent_term


def _scaled_vectors(
    examples: DataFrame, vocabulary: HashSet, ratios: np.ndarray
) -> DataFrame:
    def vectorize(texts: pa.Array) -> pa.Array:
        text_indices, feature_indices, values = _extract_features(texts, vocabulary)
        matrix = np.zeros((len(texts), len(ratios)), np.float32)
        matrix[text_indices, feature_indices] = values * ratios[feature_indices]
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(ratios), matrix.ravel()
        )

    features = map_texts(vectorize, "array<float>", "text").alias("features")
    features_df = materialise_to_parquet(
        examples.select(col("label").cast("double"), features)
    )
    return features_df.withColumn("features", array_to_vector(col("features")))


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) for each n-gram length, then for whole words."""
    normalized = NormalizedTexts(texts)
    hasher = SpanHasher(normalized.characters)
    text_indices = lengths_to_segment_ids(np.diff(normalized.offsets)).astype(np.uint16)
    for length in GRAM_LENGTHS:
        hashes = (hasher.sliding(length) >> (_TEXT_BITS + 1)).view(np.int64)
        is_within_text = text_indices[: len(hashes)] == text_indices[length - 1 :]
        yield text_indices[: len(hashes)][is_within_text], hashes[is_within_text]
    word_hashes = hasher.spans(
        normalized.word_starts - 1, normalized.word_ends + 1
    ) >> (_TEXT_BITS + 1)
    yield text_indices[normalized.word_starts], word_hashes.view(np.int64)


def _count_pairs(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, ...]:
    """Return the distinct (text index, n-gram) pairs and their counts, sorted by n-gram."""
    keys = np.sort(
        np.concatenate(
            [ngrams << _TEXT_BITS | text_indices for text_indices, ngrams in pairs]
        )
    )
    starts, counts = find_runs(keys)
    return keys[starts] & ((1 << _TEXT_BITS) - 1), keys[starts] >> _TEXT_BITS, counts


def _extract_features(texts: pa.Array, vocabulary: HashSet) -> tuple[np.ndarray, ...]:
    """Return text indices, feature indices and the square root of counts per 1,000 characters.

    Text lengths are smoothed by adding 200 characters, so one n-gram cannot dominate a short text.
    """
    matches = (
        (text_indices, *vocabulary.find(hashes))
        for text_indices, hashes in _extract_ngrams(texts)
    )
    text_indices, feature_indices, counts = _count_pairs(
        (text_indices[positions], vocab_indices)
        for text_indices, positions, vocab_indices in matches
    )
    lengths = pc.utf8_length(texts).to_numpy() + 200
    return text_indices, feature_indices, np.sqrt(1000 * counts / lengths[text_indices])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each n-gram's document frequency for every chunk of toxic or clean texts."""
    for batch in batches:
        for is_toxic in (True, False):
            texts = batch["text"].filter(pc.equal(batch["label"], is_toxic))
            for chunk in chunk_texts(texts, _COUNTING_BYTES):
                _, ngrams, _ = _count_pairs(_extract_ngrams(texts[chunk]))
                starts, counts = find_runs(ngrams)
                toxic, clean = np.outer([is_toxic, not is_toxic], counts).astype(
                    np.int32
                )
                yield pa.record_batch(
                    {"gram": ngrams[starts], "toxic": toxic, "clean": clean}
                )
