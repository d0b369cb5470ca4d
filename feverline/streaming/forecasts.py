"""Streaming jobs over the forecast log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, to_date, trunc

from feverline.ml import evaluation
from feverline.streaming.sinks import RunningStream, Sink


def monitor_forecasts(
    forecasts: DataFrame, sink: Sink, threshold: float = evaluation.ALERT_THRESHOLD
) -> RunningStream:
    """Maintain monthly confusion matrix counts, pending counts and F1 scores per forecaster."""
    pending_count = count("*") - count_if(col("outcome").isin(0, 1))
    f1_score = evaluation.f1_score(
        "true_positives", "false_positives", "false_negatives"
    )
    monthly_metrics = (
        evaluation.filter_valid_forecasts(forecasts)
        .groupBy(
            "forecaster", trunc(to_date("issued_at"), "month").alias("month_start")
        )
        .agg(*evaluation.confusion_counts(threshold), pending_count.alias("pending"))
        .withColumn("f1_score", f1_score)
    )
    return sink.upsert_months(monthly_metrics, ["forecaster"])
