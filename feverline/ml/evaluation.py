"""Forecast evaluation: confusion matrix, per-class metrics, threshold tuning, curves and ROC AUC.

The input has a surge `probability` and an `outcome` label (1 for surge, 0 for normal). Rows with an
invalid probability or label are ignored. `by` evaluates groups, such as forecasters, separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from feverline.functions import ColumnOrName, as_column
from feverline.functions.numbers import ratio_or_zero
from feverline.primitives.ordering import SlidingWindow, add_running_totals
from feverline.sources.scratch import checkpoint

# Well below 0.5, because a missed surge costs more than a false alarm.
ALERT_THRESHOLD = 0.20
THRESHOLD_PERCENTS = tuple(range(10, 55, 5))


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts with a probability between 0 and 1."""
    return forecasts.filter("probability BETWEEN 0 AND 1")


def filter_labelled_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts with a valid probability and a known outcome."""
    return filter_valid_forecasts(forecasts).filter("outcome IN (0, 1)")


def predict(forecasts: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Add `prediction`: 1 if the probability is at least the threshold, else 0."""
    is_alert = col("probability") >= threshold
    return filter_valid_forecasts(forecasts).withColumn(
        "prediction", is_alert.cast("int")
    )


def confusion_counts(threshold: float = ALERT_THRESHOLD) -> list[Column]:
    """Aggregates for the four cells of the confusion matrix."""
    is_alert = col("probability") >= threshold
    is_normal = col("outcome") == 0
    is_surge = col("outcome") == 1
    return [
        count_if(is_normal & ~is_alert).alias("true_negatives"),
        count_if(is_normal & is_alert).alias("false_positives"),
        count_if(is_surge & ~is_alert).alias("false_negatives"),
        count_if(is_surge & is_alert).alias("true_positives"),
    ]


def f1_score(tp: ColumnOrName, fp: ColumnOrName, fn: ColumnOrName) -> Column:
    """Return the harmonic mean of precision and recall, or 0 if neither is defined."""
    twice_tp = 2 * as_column(tp)
    return ratio_or_zero(twice_tp, twice_tp + as_column(fp) + as_column(fn))


def confusion_matrix(
    forecasts: DataFrame, by: Sequence[str] = (), threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix counts and `accuracy`."""
    accuracy = try_divide(col("true_negatives") + col("true_positives"), "forecasts")
    return (
        filter_labelled_forecasts(forecasts)
        .groupBy(*by)
        .agg(*confusion_counts(threshold), F.count("*").alias("forecasts"))
        .withColumn("accuracy", accuracy)
        .drop("forecasts")
    )


def classification_report(
    forecasts: DataFrame, by: Sequence[str] = (), threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with macro and weighted averages."""

    def compute_class_metrics(
        tp: str, fp: str, fn: str
    ) -> tuple[dict[str, Column], Column]:
        support = col(tp) + col(fn)
        metrics = {
            "precision_score": ratio_or_zero(tp, col(tp) + col(fp)),
            "recall_score": ratio_or_zero(tp, support),
            "f1_score": f1_score(tp, fp, fn),
        }
        return metrics, support

    def build_row(label: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return struct(
            lit(label).alias("label"), *metric_columns, support.alias("support")
        )

    normal, normal_support = compute_class_metrics(
        "true_negatives", "false_negatives", "false_positives"
    )
    surge, surge_support = compute_class_metrics(
        "true_positives", "false_positives", "false_negatives"
    )
    total_support = normal_support + surge_support
    macro_avg = {name: (normal[name] + surge[name]) / 2 for name in normal}
    weighted_avg = {
        name: ratio_or_zero(
            normal[name] * normal_support + surge[name] * surge_support, total_support
        )
        for name in normal
    }
    report_rows = array(
        build_row("Normal", normal, normal_support),
        build_row("Surge", surge, surge_support),
        build_row("macro avg", macro_avg, total_support),
        build_row("weighted avg", weighted_avg, total_support),
    )
    return confusion_matrix(forecasts, by, threshold).select(*by, inline(report_rows))


def sweep_thresholds(
    forecasts: DataFrame,
    by: Sequence[str] = (),
    percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Compute the surge-class F1 at each threshold in a single pass.

    `chosen` flags the lowest threshold with the best F1, or the highest threshold if every F1 is 0.
    """

    def evaluate_threshold(percent: int) -> Column:
        _, fp, fn, tp = confusion_counts(percent / 100)
        return struct(
            lit(percent).alias("threshold_percent"),
            lit(percent / 100).alias("threshold"),
            f1_score(tp, fp, fn).alias("f1_score"),
        )

    best_f1 = array_max("trials.f1_score")
    position = when(best_f1 > 0, array_position("trials.f1_score", best_f1)).otherwise(
        len(percents)
    )
    chosen_percent = element_at("trials.threshold_percent", position.cast("int"))
    return (
        filter_labelled_forecasts(forecasts)
        .groupBy(*by)
        .agg(array(*map(evaluate_threshold, sorted(percents))).alias("trials"))
        .select(*by, inline("trials"), chosen_percent.alias("chosen"))
        .withColumn("chosen", col("chosen") == col("threshold_percent"))
    )


def _count_by_threshold(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count `normals` and `surges` at each distinct probability (`threshold`)."""
    return (
        filter_labelled_forecasts(forecasts)
        .groupBy(*by, col("probability").alias("threshold"))
        .agg(
            F.sum(1 - col("outcome")).alias("normals"), F.sum("outcome").alias("surges")
        )
    )


def _accumulate_alert_counts(
    counts: DataFrame, by: Sequence[str], is_point: Column
) -> DataFrame:
    """Add cumulative alert counts and point indices by descending threshold, plus class totals."""
    return add_running_totals(
        counts,
        by=by,
        order=[-col("threshold")],
        running={
            "point": is_point.cast("int"),
            "false_alarms": "normals",
            "hits": "surges",
        },
        overall={"negatives": "normals", "positives": "surges"},
    )


def _build_curve(
    points: DataFrame, by: Sequence[str], **metrics: tuple[Column, Column]
) -> DataFrame:
    """Build a curve starting at point 0. Each metric is (value at threshold, value at point 0)."""
    is_origin = col("point") == 0
    with_origin = expr("if(point = 1, array(0L, 1L), array(point))")
    return points.withColumn("point", explode(with_origin)).select(
        *by,
        "point",
        when(~is_origin, col("threshold")).alias("threshold"),
        *[
            when(is_origin, origin).otherwise(value).alias(name)
            for name, (value, origin) in metrics.items()
        ],
    )


def pr_curve(forecasts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall at every distinct probability, highest first."""
    precision = try_divide("hits", col("hits") + col("false_alarms"))
    recall = coalesce(try_divide("hits", "positives"), lit(1.0))
    return _build_curve(
        _accumulate_alert_counts(
            _count_by_threshold(forecasts, by), by, is_point=lit(True)
        ),
        by,
        precision_score=(precision, lit(1.0)),
        recall_score=(recall, lit(0.0)),
    )


def roc_curve(forecasts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute false and true positive rates, dropping intermediate points between equal steps."""

    def flag_corners(window: WindowSpec) -> dict[str, Column]:
        step = struct("normals", "surges")
        is_first = lag("threshold").over(window).isNull()
        return {"corner": is_first | ~step.eqNullSafe(lead(step).over(window))}

    def compute_rate(count: str, total: str) -> tuple[Column, Column]:
        return try_divide(count, total), try_divide(lit(0), total)

    counts = checkpoint(_count_by_threshold(forecasts, by))
    sliding_window = SlidingWindow(counts, by, [-col("threshold")], before=1, after=1)
    flagged = sliding_window.add(counts, flag_corners)
    return _build_curve(
        _accumulate_alert_counts(flagged, by, is_point=col("corner")).filter("corner"),
        by,
        false_positive_rate=compute_rate("false_alarms", "negatives"),
        true_positive_rate=compute_rate("hits", "positives"),
    )


def roc_auc(forecasts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC: the fraction of surge-normal pairs ranked correctly; ties count half.

    Pair counts use decimals, since they overflow 64-bit integers at a few billion forecasts.
    """
    twice_u_statistic = expr(
        "double(sum(CAST(normals AS decimal(19)) * (2 * hits - surges)))"
    )
    return (
        _accumulate_alert_counts(
            _count_by_threshold(forecasts, by), by, is_point=lit(True)
        )
        .groupBy(*by)
        .agg(
            F.sum("surges").alias("positives"),
            F.sum("normals").alias("negatives"),
            try_divide(
                twice_u_statistic, 2.0 * F.sum("surges") * F.sum("normals")
            ).alias("auc"),
        )
    )


def approximate_roc_auc(
    forecasts: DataFrame, by: Sequence[str], points: int = 400
) -> DataFrame:
    """Approximate ROC AUC in a single pass, without sorting the forecasts.

    Each class is summarised by `points` evenly spaced quantiles of its probabilities. This shifts
    its CDF by at most 0.5 / `points`, and the quantile sketch adds up to 0.2 / `points`, so the AUC
    error is at most 1.4 / `points` for any score distribution.
    """
    midpoints = expr(
        f"array({', '.join(f'{(i + 0.5) / points!r}D' for i in range(points))})"
    )
    is_surge = col("outcome") == 1

    def compute_quantiles(in_class: Column) -> Column:
        probability = when(in_class, col("probability"))
        return coalesce(percentile_approx(probability, midpoints, 5 * points), array())

    group_keys = [*by, "positives", "negatives"]
    class_quantiles = (
        filter_labelled_forecasts(forecasts)
        .dropna(subset=list(by))
        .groupBy(*by)
        .agg(
            count_if(is_surge).alias("positives"),
            count_if(~is_surge).alias("negatives"),
            array(compute_quantiles(~is_surge), compute_quantiles(is_surge)).alias(
                "classes"
            ),
        )
        .select(*group_keys, posexplode("classes").alias("outcome", "quantiles"))
        .withColumn("probability", explode("quantiles"))
    )
    # Each window partition has at most 2 * points rows.
    cumulative_tp = F.sum("surges").over(
        Window.partitionBy(*by).orderBy(desc("threshold"))
    )
    return (
        _count_by_threshold(class_quantiles, group_keys)
        .withColumn("won", col("normals") * (cumulative_tp - col("surges") / 2))
        .groupBy(*group_keys)
        .agg(try_divide(F.sum("won"), F.sum("surges") * F.sum("normals")).alias("auc"))
    )
