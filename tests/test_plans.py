"""Tests for physical plan scalability: column pruning, pushdown, shuffles, scans and skew."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

from feverline import schemas
from feverline.operators import cleaning, surges, weather
from feverline.plans.catalog import QUERIES
from feverline.plans.dataset import Dataset
from feverline.primitives.ordering import SLICE_ROWS_SETTING
from tests.building import VALID_REPORT, new_session

REPORT_COUNT = 90_000


def capture_query_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("yearly_totals", {"year", "cases"}),
        ("climate_ranges", {"temp", "preci"}),
        ("state_overview", {"state_ut", "district", "disease", "year"}),
        ("disease_breakdown", {"state_ut", "district", "disease", "cases"}),
        ("confusion_matrix", {"forecaster", "probability", "outcome"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, capsys, name, columns):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        capture_query_plan(QUERIES[name](spark, small_dir), capsys),
    )
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == columns


def test_forecast_validity_filters_are_pushed_down(spark, small_dir, capsys):
    plan = capture_query_plan(QUERIES["confusion_matrix"](spark, small_dir), capsys)
    assert "In(outcome, [0,1])" in plan and "LessThanOrEqual(probability,1.0)" in plan


def test_cleaning_shuffles_full_rows_once_and_uses_no_python_udfs(
    spark, medium_dir, capsys
):
    plan = capture_query_plan(Dataset(spark, medium_dir).cleaned(), capsys)
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert sum("week_label" in columns for columns in exchange_inputs) == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("clean_reports", 5),
        ("profile_raw_reports", 5),
        ("surge_labels", 3),
        ("surge_labels_weeks_ahead", 3),
        ("class_balance", 3),
        ("detect_surges", 3),
        ("disease_breakdown", 2),
        ("cleaning_audit", 1),
        ("missing_values_before_after", 1),
        ("surge_feature_names", 1),
    ],
)
def test_report_scan_count_is_within_limit(spark, small_dir, name, most):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    report_count = Dataset(spark, small_dir).raw().count()
    session = new_session(spark)
    session.conf.set(SLICE_ROWS_SETTING, "200")
    sc.setJobGroup(job_group, name)
    QUERIES[name](session, small_dir).write.format("noop").mode("overwrite").save()
    sc.setLocalProperty("spark.jobGroup.id", None)

    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    input_counts = [
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    ]
    assert (
        1
        <= sum(
            count // report_count for count in input_counts if count % report_count == 0
        )
        <= most
    )


@pytest.fixture(scope="module")
def flooded(spark, small_dir) -> tuple[Dataset, DataFrame]:
    """Return a dataset and skewed reports in a session with automatic broadcast joins disabled.

    Half of the reports are identical except for their record ID.
    """
    session = new_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    raw_df = (
        session.range(0, REPORT_COUNT, 1, 16)
        .toDF("record_id")
        .withColumns({name: lit(VALID_REPORT[name]) for name in schemas.REPORT_FIELDS})
        .withColumn(
            "district",
            expr("if(record_id % 2 = 0, 'Hotport', string(record_id % 997))"),
        )
        .withColumn("cases", expr("if(record_id % 2 = 0, '7', string(record_id % 31))"))
    )
    return Dataset(session, small_dir), raw_df


STEPS = {
    "cleaning": lambda dataset, raw_df: cleaning.clean_reports(
        raw_df, dataset.census()
    ),
    "census": lambda dataset, raw_df: cleaning.impute_and_enrich(
        cleaning.parse_reports(raw_df), dataset.census()
    ),
    "labels": lambda dataset, raw_df: surges.label_surges(
        cleaning.parse_reports(raw_df)
    ),
    "weather": lambda dataset, raw_df: weather.align_readings(
        cleaning.parse_reports(raw_df), dataset.read("climate_readings")
    ),
}


@pytest.mark.parametrize("step", STEPS)
def test_duplicate_reports_do_not_skew_partitions(flooded, step):
    result = STEPS[step](*flooded).withColumn("task", spark_partition_id()).toArrow()
    partition_sizes = result["task"].to_pandas().value_counts()
    assert (
        partition_sizes.sum() == REPORT_COUNT
        and partition_sizes.max() < REPORT_COUNT / 5
    )
