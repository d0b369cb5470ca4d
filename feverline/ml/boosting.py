"""Gradient-boosted trees on a fixed number of features, as an alternative to random forests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, get, lit, pmod, when

from feverline.functions.numbers import seeded_hash
from feverline.ml import DEFAULT_SEED
from feverline.ml.sampling import class_counts
from feverline.primitives.joins import lookup_join
from feverline.primitives.layout import (
    MIN_TASKS,
    ROWS_PER_TASK,
    repartition_deterministically,
)
from feverline.schemas import SERIES_KEYS
from feverline.sources.scratch import checkpoint

_GROUPINGS = {"district": ("district",), "disease": ("disease",), "series": SERIES_KEYS}
_FOLDS = 5
# Smooth each group's surge rate with this many pseudo-observations at the overall rate.
_PRIOR_REPORTS = 20


def score_with_boosted_trees(
    df: DataFrame,
    numeric_cols: Sequence[str],
    num_trees: int = 20,
    max_depth: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on the rows whose `split` is 'train' and add `probability` to all rows.

    District, disease and series are each encoded as two features: their training report count and
    their surge rate in the training data.
    """
    label_counts = class_counts(df.filter("split = 'train'"))
    if not all(label_counts.values()):
        return df.withColumn("probability", lit(float(label_counts[1] > 0)))

    encoded_cols = [
        f"{name}_{stat}" for name in _GROUPINGS for stat in ("reports", "rate")
    ]
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *encoded_cols], outputCol="features"
    )
    encoded_df = assembler.transform(
        with_target_encoding(df, label_counts[1] / sum(label_counts.values()), seed)
    )
    num_partitions = max(MIN_TASKS, sum(label_counts.values()) // ROWS_PER_TASK)
    encoded_df = checkpoint(
        repartition_deterministically(
            encoded_df.drop(*encoded_cols), ["record_id"], num_partitions
        )
    )
    classifier = GBTClassifier(
        labelCol="surge", maxIter=num_trees, maxDepth=max_depth, stepSize=0.2, seed=seed
    )
    scored_df = classifier.fit(encoded_df.filter("split = 'train'")).transform(
        encoded_df
    )
    probability = vector_to_array(col("probability"))[1]
    return checkpoint(scored_df.select(*df.columns, probability.alias("probability")))


def with_target_encoding(
    df: DataFrame, overall_rate: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `<grouping>_reports` and `<grouping>_rate`, both computed from training rows only.

    Training rows use out-of-fold rates to prevent target leakage.
    """
    assigned_fold = pmod(seeded_hash(seed, "fold", "record_id"), lit(_FOLDS)).cast(
        "int"
    )
    fold = col("_fold")
    df = df.withColumn(
        "_fold", when(col("split") == "train", assigned_fold).otherwise(_FOLDS)
    )
    train_df = df.filter("split = 'train'")
    rates = [
        (
            count_if((fold != held_out) & (col("surge") == 1))
            + _PRIOR_REPORTS * overall_rate
        )
        / (count_if(fold != held_out) + _PRIOR_REPORTS)
        for held_out in range(_FOLDS + 1)
    ]
    for name, keys in _GROUPINGS.items():
        group_stats = train_df.groupBy(*keys).agg(
            count("*").alias(f"{name}_reports"), array(*rates).alias("_rates")
        )
        df = (
            lookup_join(df, group_stats, keys)
            .withColumn(f"{name}_rate", get("_rates", fold))
            .fillna({f"{name}_reports": 0, f"{name}_rate": overall_rate})
            .drop("_rates")
        )
    return df.drop("_fold")
