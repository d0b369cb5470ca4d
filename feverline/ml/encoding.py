"""Encode reports as feature vectors for Spark ML random forests."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    when,
)

from feverline.ml.features import INDICATOR_COLUMNS
from feverline.schemas import SERIES_KEYS

# Sentinel for missing values. It sorts below all real values, so one tree split can isolate it.
_MISSING = -1e30


def _indicator_names() -> list[Column]:
    return [concat(lit(f"{col_name}_"), col_name) for col_name in SERIES_KEYS]


@dataclass(frozen=True)
class Encoder:
    """Builds feature vectors of the `numeric` features followed by the one-hot `indicators`.

    The indicators come from the training rows, so their number is bounded by the training set size.
    Unseen districts and diseases are encoded as all zeros.
    """

    numeric: tuple[str, ...]
    indicators: tuple[str, ...]

    @classmethod
    def of(cls, features: DataFrame, numeric_cols: Sequence[str]) -> Encoder:
        """Build an encoder from a table mapping each `feature` to its vector index, `number`."""
        names = [
            name for _, name in sorted(features.select("number", "feature").collect())
        ]
        return cls(tuple(numeric_cols), tuple(names[len(numeric_cols) :]))

    def listed(self, spark: SparkSession) -> DataFrame:
        """Return the feature index table from which `of` can rebuild this encoder."""
        names = [*self.numeric, *self.indicators]
        indices = pa.array(range(len(names)), pa.int32())
        return spark.createDataFrame(pa.table({"number": indices, "feature": names}))

    def encode(self, reports: DataFrame) -> DataFrame:
        """Add each report's feature vector as the `features` column."""
        if not self.indicators:
            return self._assemble(reports)
        with_names_df = reports.withColumn(
            "_names", array_compact(array(*_indicator_names()))
        )
        return self._assemble(self._one_hot.transform(with_names_df).drop("_names"))

    def apply(
        self, batch_fn: Callable[[list[np.ndarray], list[np.ndarray]], np.ndarray]
    ) -> Column:
        """Compute a double column from the features with an Arrow UDF, without building vectors.

        `batch_fn` receives the numeric columns and each report's district and disease indices into
        `indicators`, or -1 where there is no match.
        """
        vocabulary = pa.array(self.indicators, pa.string())
        num_numeric = len(self.numeric)

        def apply_to_batch(*columns: pa.Array) -> pa.Array:
            numeric_values = [column.to_numpy() for column in columns[:num_numeric]]
            if np.isnan(numeric_values).any():
                raise ValueError("a numeric feature is NaN; a missing one must be null")
            indicator_indices = [
                pc.index_in(names, vocabulary).fill_null(-1).to_numpy()
                for names in columns[num_numeric:]
            ]
            return pa.array(batch_fn(numeric_values, indicator_indices))

        imputed_cols = [coalesce(name, lit(_MISSING)) for name in self.numeric]
        return arrow_udf(apply_to_batch, "double")(*imputed_cols, *_indicator_names())

    def blend(self, synthetic_df: DataFrame) -> DataFrame:
        """Encode SMOTE rows, interpolating indicators between the base report and its neighbour."""
        if not self.indicators:
            return self._assemble(synthetic_df)
        num_indicators = len(self.indicators)
        gap = col("gap")
        segments, next_index = [], lit(0)
        for name in INDICATOR_COLUMNS:
            base_index, neighbour_index = (
                col(side)[name] - len(self.numeric) for side in ("base", "neighbour")
            )
            for index in (
                least(base_index, neighbour_index),
                when(
                    base_index != neighbour_index, greatest(base_index, neighbour_index)
                ),
            ):
                base_value, neighbour_value = (
                    side.eqNullSafe(index).cast("double")
                    for side in (base_index, neighbour_index)
                )
                zeros = array_repeat(lit(0.0), (index - next_index).cast("int"))
                segment = concat(
                    zeros, array(base_value + gap * (neighbour_value - base_value))
                )
                segments.append(coalesce(segment, array()))
                next_index = coalesce(index + 1, next_index)
        values = concat(
            *segments, array_repeat(lit(0.0), (num_indicators - next_index).cast("int"))
        )
        interpolated_df = synthetic_df.withColumn(
            "_indicators", array_to_vector(values)
        )
        size_hint = VectorSizeHint(
            inputCol="_indicators", size=num_indicators, handleInvalid="optimistic"
        )
        return self._assemble(size_hint.transform(interpolated_df))

    @cached_property
    def _one_hot(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            list(self.indicators), "_names", "_indicators"
        )

    def _assemble(self, df: DataFrame) -> DataFrame:
        imputed_cols = {
            f"_{name}": coalesce(name, lit(_MISSING)) for name in self.numeric
        }
        input_cols = (
            [*imputed_cols, "_indicators"] if self.indicators else list(imputed_cols)
        )
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        assembled_df = assembler.transform(df.withColumns(imputed_cols)).drop(
            *input_cols
        )
        # Keep only the vector size: per-feature metadata would bloat every query plan and task.
        size_metadata = {
            "ml_attr": {"num_attrs": len(self.numeric) + len(self.indicators)}
        }
        return assembled_df.withMetadata("features", size_metadata)
