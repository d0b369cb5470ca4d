"""Tests for job outputs, metrics, rerun behaviour and the CLI."""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feverline import cli, schemas
from feverline.errors import SchemaError, UnsafeOutputError
from feverline.jobs import clean, corrections, ingest, reporting, training
from feverline.operators import cleaning
from feverline.primitives.ordering import MAX_SLICE_ROWS_SETTING
from feverline.sources.lookups import read_census
from feverline.sources.stored import StoredTable
from feverline.sources.tables import CSV_FILE_ROWS_SETTING
from tests.building import (
    make_arrow_table,
    to_csv_line,
    new_session,
    reports,
    write_dataset,
    write_table,
)
from tests.comparing import assert_matches_sql, get_expected_rows


@pytest.fixture
def path(awkward_dir):
    return lambda table_name: f"{awkward_dir}/{table_name}.parquet"


def write_input_csv(
    csv_path: Path, rows: list[dict], header=tuple(schemas.REPORT_FIELDS), extra=()
) -> None:
    csv_path.parent.mkdir(parents=True, exist_ok=True)
    data_lines = [to_csv_line(row.get(name.lower()) for name in header) for row in rows]
    csv_path.write_text(
        "\n".join([to_csv_line(header), *data_lines, *extra]), encoding="utf-8"
    )


def read_output_csv(output_dir: Path) -> list[dict]:
    rows = []
    for part_path in sorted(output_dir.glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def list_visible_entries(directory: Path) -> set[str]:
    return {entry.name for entry in directory.iterdir() if entry.name[0] not in "._"}


def test_ingest_uses_per_file_headers_and_is_idempotent(spark, tmp_path):
    reversed_header = [name.upper() for name in reversed(schemas.REPORT_FIELDS)]
    # The extra lines are intentionally malformed.
    write_input_csv(
        tmp_path / "in/a.csv", reports({"cases": "1"}), extra=['x,"open', "", "," * 14]
    )
    write_input_csv(
        tmp_path / "in/b.csv",
        reports({"cases": "2", "disease": 'A, "b"'}),
        ["", *reversed_header],
    )
    write_input_csv(tmp_path / "in/c.csv", reports({}), reversed_header[1:])
    for _ in range(2):
        ingested_df, metrics = ingest.ingest_files(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert sorted(ingested_df.select("cases", "disease", "year").collect()) == [
        ("1", "Dengue", 2021),
        ("2", 'A, "b"', 2021),
    ]
    rejection_counts = {"bad_header": 1, "bad_quoting": 1, "too_many_fields": 1}
    assert metrics == {"loaded_rows": 2, "rejected_lines": rejection_counts}
    assert ingest.load_reports(spark, str(tmp_path / "out/reports")).count() == 2
    with pytest.raises(SchemaError, match="has a header with the columns"):
        ingest.load_reports(spark, str(tmp_path / "in/c.csv"))


def test_cleaning_overwrites_output_in_series_order_and_reports_metrics(
    spark, tmp_path
):
    rows = reports(
        {"district": None},
        {"year": None},
        {"day": 20, "cases": "?", "deaths": None},
        {"district": "Ariyalur"},
        {"state_ut": "Goa"},
    )
    source_path = write_table(tmp_path / "raw.parquet", rows, schemas.RAW_REPORTS)
    output_dir = tmp_path / "out"
    clean.clean_reports(spark, source_path, str(output_dir), state_filter="goa")
    assert [row["record_id"] for row in read_output_csv(output_dir)] == ["5"]
    assert clean.clean_reports(spark, source_path, str(output_dir)).figures == {
        "loaded_rows": 5,
        "filtered_rows": 4,
        "saved_rows": 4,
        "missing_cells_before": 5,
        "missing_cells_after": 3,
    }
    assert [row["record_id"] for row in read_output_csv(output_dir)] == [
        "4",
        "3",
        "2",
        "1",
    ]


@pytest.mark.parametrize(
    "job",
    [
        clean.clean_reports,
        clean.curate_reports,
        clean.clean_every_state,
        ingest.quarantine_lines,
        reporting.list_surges,
    ],
)
def test_job_refuses_to_overwrite_input(spark, tmp_path, job):
    write_input_csv(tmp_path / "year=2021/part-0.csv", reports({}))
    for output_dir in (f"file://{tmp_path}/year=2021/", str(tmp_path)):
        with pytest.raises(UnsafeOutputError):
            job(spark, str(tmp_path / "year=2021"), output_dir)
    assert (tmp_path / "year=2021/part-0.csv").exists()


def test_exports_features_from_clean_table_without_record_ids(spark, tmp_path):
    (tmp_path / "clean.csv").write_text(
        "district,disease,date,mon,cases,temp_celsius,rainfall_mm,leaf_area_index,remark\n"
        "Erode,Dengue,2021-02-03,2,90.0,27.0,1.0,1.0,\n"
        "Erode,Dengue,2021-01-03,1,1.0,27.0,1.0,1.0,\n"
        "Erode,Dengue,2021-01-03,1,1.0,27.0,1.0,1.0,\n"
    )
    result = training.export_features(
        spark, str(tmp_path / "clean.csv"), str(tmp_path / "out")
    )
    assert sorted(result.table.select("record_id", "surge").collect()) == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]
    feature_names = pq.read_table(tmp_path / "out/feature_names")["feature"].to_pylist()
    assert feature_names[4:] == ["cases", "district_Erode", "disease_Dengue"]


def test_curation_reports_repair_metrics(spark, tmp_path):
    districts = ["Chennai", "Kanyakumari", "Kanniyakumari", "chennai", None]
    rows = reports(*[{"district": district} for district in districts])
    source_path = write_table(tmp_path / "raw.parquet", rows, schemas.RAW_REPORTS)
    assert clean.curate_reports(spark, source_path, str(tmp_path / "out")).figures == {
        "rows_before_repair": 5,
        "rows_without_census": 3,
        "rows_after_repair": 3,
        "districts_kept": 2,
    }
    district_counts = [
        tuple(row.values()) for row in read_output_csv(tmp_path / "out_districts")
    ]
    assert district_counts == [("Chennai", "1"), ("Kanniyakumari", "2")]


def test_single_state_rerun_overwrites_all_and_only_its_partitions(spark, tmp_path):
    def run_cleaning(*overrides, **options) -> None:
        source_path = write_table(
            tmp_path / "raw.parquet", reports(*overrides), schemas.RAW_REPORTS
        )
        clean.clean_every_state(spark, source_path, str(output_dir), **options)

    output_dir = tmp_path / "out"
    goa = {"state_ut": "Goa/Daman"}
    run_cleaning({}, {**goa, "year": 2019}, {**goa, "year": None})
    other_state_files = set(
        output_dir.glob("state_folder=tamil_nadu-*/year=2021/part-*")
    )
    run_cleaning({"cases": "99"}, {**goa, "year": 2020}, only_state=" GOA/daman")
    assert other_state_files and all(file.exists() for file in other_state_files)
    stored_df = spark.read.parquet(str(output_dir))
    assert sorted(stored_df.select("state_key", "year", "cases").collect()) == [
        ("goa/daman", 2020, 10),
        ("tamil nadu", 2021, 10),
    ]


def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, path, tmp_path
):
    corrections_table = pq.read_table(path("report_corrections"))
    for batch_index in (2, 0, 1, 0):
        batch_path = str(tmp_path / f"batch-{batch_index}.parquet")
        pq.write_table(
            corrections_table.take(list(range(batch_index, len(corrections_table), 3))),
            batch_path,
        )
        result = corrections.upsert_corrections(
            spark, path("outbreak_reports"), batch_path, str(tmp_path / "out")
        )
    assert_matches_sql(result.table, "upsert_report_corrections", awkward_dir)


def test_interrupted_refresh_matches_full_rebuild_after_retry(
    spark, awkward_dir, path, tmp_path, monkeypatch
):
    def refresh(batch_path: str = path("report_corrections")):
        input_paths = path("outbreak_reports"), batch_path
        return corrections.refresh_clean_reports(
            spark, *input_paths, str(output_dir), path("district_census")
        )

    def fail_on_clean_table(table: StoredTable, staging_path: str) -> None:
        if table.path.endswith("/clean"):
            raise InterruptedError
        original_publish(table, staging_path)

    output_dir = tmp_path / "out"
    original_publish = StoredTable._publish
    assert refresh(
        write_table(tmp_path / "none.parquet", [], schemas.CORRECTIONS)
    ).table.isEmpty()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_publish", fail_on_clean_table)
        refresh()
    assert refresh().table.isEmpty()

    changelog_df = spark.read.parquet(str(output_dir / "changes")).drop("refresh")
    assert_matches_sql(changelog_df, "refresh_clean_reports", awkward_dir)
    corrected_tables = {
        "outbreak_reports": get_expected_rows("upsert_report_corrections", awkward_dir),
        "district_census": pq.read_table(path("district_census")).to_pylist(),
    }
    stored_df = spark.read.parquet(str(output_dir / "clean/current")).select(
        *schemas.CLEAN_REPORTS
    )
    assert_matches_sql(
        stored_df,
        "clean_reports",
        write_dataset(tmp_path / "rebuilt", corrected_tables),
    )


def test_refresh_recomputes_only_affected_series_and_applies_updated_median(
    spark, tmp_path
):
    def refresh_and_verify(
        correction_id: int, record_id: int, state_filter: str = "Tamil", **updates
    ) -> int:
        rows[record_id - 1] |= updates
        metadata = {
            "correction_id": correction_id,
            "corrected_at": datetime(2024, 1, correction_id),
        }
        correction = {**rows[record_id - 1], **metadata, "change_type": "upsert"}
        batch_path = write_table(
            tmp_path / f"{correction_id}.parquet", [correction], schemas.CORRECTIONS
        )
        result = corrections.refresh_clean_reports(
            spark, source_path, batch_path, output_dir, None, state_filter
        )
        corrected_df = spark.createDataFrame(
            make_arrow_table(rows, schemas.RAW_REPORTS)
        )
        rebuilt_df = cleaning.clean_reports(
            corrected_df, read_census(spark), state_filter
        )
        stored_df = spark.read.parquet(f"{output_dir}/clean/current").select(
            *rebuilt_df.columns
        )
        assert sorted(stored_df.collect()) == sorted(rebuilt_df.collect())
        return result.figures["cleaned_rows"]

    salem_rows = [
        {"district": "Salem", "preci": rainfall} for rainfall in (None, 1.0, 5.0)
    ]
    rows = reports(
        {}, {"cases": None}, {"district": "Erode"}, *salem_rows, {"state_ut": "Goa"}
    )
    source_path = write_table(tmp_path / "raw.parquet", rows, schemas.RAW_REPORTS)
    output_dir = str(tmp_path / "out")
    assert refresh_and_verify(1, 1, district="Erode", cases="30", preci=9.0) == 3
    assert refresh_and_verify(2, 2, preci=9.0) == 1
    assert (
        spark.read.parquet(f"{output_dir}/clean/current")
        .filter("rainfall_mm = 5")
        .count()
        == 2
    )
    assert refresh_and_verify(3, 2, "Tamil|Goa") == 7


def test_ingest_rejects_output_inside_input_directory(spark, tmp_path):
    write_input_csv(tmp_path / "a.csv", reports({}))
    for job in (ingest.ingest_files, ingest.quarantine_lines):
        with pytest.raises(UnsafeOutputError, match="rerun"):
            job(spark, str(tmp_path), str(tmp_path / "out"))


@pytest.mark.parametrize("setting", [MAX_SLICE_ROWS_SETTING, CSV_FILE_ROWS_SETTING])
def test_row_limits_split_output_files_and_preserve_sort_order(
    spark, small_dir, tmp_path, setting
):
    session = new_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(setting, "300")
    result = clean.clean_reports(
        session, f"{small_dir}/outbreak_reports.parquet", str(tmp_path)
    )
    expected_ids = [
        str(row.record_id)
        for row in result.table.orderBy(*cleaning.output_sort_order()).collect()
    ]
    assert len(list_visible_entries(tmp_path)) >= 4
    assert [row["record_id"] for row in read_output_csv(tmp_path)] == expected_ids


def test_charts_use_available_measures_and_overwrite_output(spark, tmp_path):
    def publish(*lines: str) -> list:
        header = "district,disease,year,mon,cases,rainfall_mm"
        (tmp_path / "table.csv").write_text("\n".join([header, *lines]))
        result = reporting.publish_charts(
            spark, str(tmp_path / "table.csv"), str(tmp_path / "out")
        )
        return sorted(result.table.collect())

    publish("Salem,Pox,2020,7,99,1")
    assert publish(
        "Erode,Pox,2021,1,3,1", "Erode,Pox,2021,1,7,3", "Erode,Pox,2021,4,5,NA"
    ) == [
        ("correlation", "rainfall_mm", "cases", 1),
        ("district", "Erode", "", 15),
        ("monthly", "2021-01", "", 10),
        ("monthly", "2021-04", "", 5),
        ("season", "Summer", "Pox", 5),
        ("season", "Winter", "Pox", 10),
        ("trend", "rainfall_mm", "intercept", 1),
        ("trend", "rainfall_mm", "slope", 2),
    ]


def test_tuning_with_minimal_schema_writes_curves_and_top_15_features(spark, tmp_path):
    lines = [f"d{i // 12},Pox,2021,{1 + i % 12},1,{i % 4 * 9}" for i in range(240)]
    source_path = tmp_path / "table.csv"
    output_dir = tmp_path / "out"
    source_path.write_text("\n".join(["district,disease,year,mon,day,cases", *lines]))
    assert (
        training.train_tuned_model(spark, str(source_path), str(output_dir)).figures[
            "roc_auc"
        ]
        == 1
    )

    def read_output(name: str) -> list[tuple]:
        return sorted(
            tuple(row.values()) for row in pq.read_table(output_dir / name).to_pylist()
        )

    assert [row[0] for row in read_output("top_features")] == list(range(1, 16))
    assert read_output("top_features")[0][1] == "cases"
    assert (read_output("pr_curve")[0][2:], read_output("pr_curve")[-1][2:]) == (
        (1, 0),
        (0.5, 1),
    )
    assert {(0, 0), (0, 1), (1, 1)} <= {row[2:] for row in read_output("roc_curve")}

    source_path.write_text("district,disease,year,mon,cases\nErode,Pox,2021,1,3")
    with pytest.raises(SchemaError, match="lacks the columns day"):
        training.train_and_chart(spark, str(source_path), str(output_dir))


def test_ranks_within_each_state_and_rerun_overwrites_all_rankings(spark, tmp_path):
    rows = reports(
        {"cases": "500"},
        {"state_ut": "Goa", "district": "Panaji", "cases": "20"},
        {"state_ut": "GOA ", "district": "Ponda"},
    )
    paths = write_table(tmp_path / "raw.parquet", rows, schemas.RAW_REPORTS), str(
        tmp_path / "out"
    )
    assert sorted(clean.rank_every_state(spark, *paths).table.collect()) == [
        ("goa", "Panaji", 1, 0.4, "Medium", 1),
        ("goa", "Ponda", 1, 0.0, None, 2),
        ("tamil nadu", "Chennai", 1, 0.0, None, 1),
    ]
    rerun_result = clean.rank_every_state(spark, *paths, state_filter="goa", limit=1)
    assert rerun_result.table.collect() == [("goa", "Panaji", 1, 0.4, "Medium", 1)]


def test_profiling_saves_every_table(spark, path, tmp_path):
    result = reporting.profile_reports(spark, path("outbreak_reports"), str(tmp_path))
    row_counts = {
        name: pq.read_table(tmp_path / name).num_rows
        for name in list_visible_entries(tmp_path)
    }
    assert result.figures["records"] == 900
    assert row_counts == {
        "overview": 1,
        "columns": 14,
        "numeric_summary": 5,
        "climate_ranges": 1,
        "disease_counts": 5,
        "yearly_totals": 7,
        "temperature_histogram": 30,
        "top_states": 7,
    }


def test_surges_are_sorted_by_cases_descending_and_counted(spark, path, tmp_path):
    surges_df, metrics = reporting.list_surges(
        spark, path("outbreak_reports"), str(tmp_path)
    )
    cases = [row.cases for row in surges_df.collect()]
    assert cases == sorted(cases, reverse=True) and metrics == {"surges": len(cases)}


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    @pytest.mark.parametrize("command", cli.COMMANDS)
    def test_every_command_prints_help(self, command, capsys):
        with pytest.raises(SystemExit) as exc_info:
            cli.main([command, "--help"])
        assert exc_info.value.code == 0 and "--show" in capsys.readouterr().out

    def test_rank_has_default_input_path(self):
        assert cli.build_parser().parse_args(["rank"]).reports == "data/raw"

    def test_train_reports_error_when_clean_table_is_missing(self, tmp_path, capsys):
        assert cli.main(["train", "--clean", str(tmp_path / "absent")]) == 1
        assert "no input at" in capsys.readouterr().err

    def test_runs_query_by_name(self, small_dir, capsys):
        assert cli.main(["query", "--name", "top_diseases", "--data", small_dir]) == 0
        assert (
            get_expected_rows("top_diseases", small_dir)[0]["disease"]
            in capsys.readouterr().out
        )

    def test_query_applies_state_filter_and_limit(self, spark, tmp_path):
        goa_rows = [
            {"state_ut": "Goa", "district": f"d{i}", "cases": str(i)} for i in range(3)
        ]
        data_dir = write_dataset(tmp_path, {"outbreak_reports": reports({}, *goa_rows)})
        result = cli.run_query(
            spark, "top_districts_by_cases", data_dir, state_filter="goa", limit=2
        )
        assert [row.district for row in result.table.collect()] == ["d2", "d1"]
        assert (
            cli.main(
                ["query", "--name", "yearly_totals", "--data", data_dir, "--limit", "2"]
            )
            == 1
        )

    def test_rank_train_and_forecast_end_to_end_from_csv(
        self, tmp_path, capsys, caplog
    ):
        monthly_rows = [
            {"mon": 1 + i % 12, "year": 2000 + i // 12, "cases": str(i % 4 * 9)}
            for i in range(60)
        ]
        write_input_csv(
            tmp_path / "raw.csv",
            reports(*monthly_rows, {"district": "Salem", "cases": "1"}),
        )
        raw_path, clean_dir, training_dir, forecast_dir = (
            str(tmp_path / n) for n in ("raw.csv", "a", "b", "c")
        )

        assert cli.main(["rank", "--reports", raw_path, "--output", clean_dir]) == 0
        stdout = capsys.readouterr().out
        assert stdout.index("Chennai") < stdout.index("Salem")

        assert cli.main(["train", "--clean", clean_dir, "--output", training_dir]) == 0
        assert list_visible_entries(Path(training_dir)) >= {
            "model",
            "top_features",
            "predictions",
            "class_balance",
        }
        for metric in (
            "saved rows = 61",
            "accuracy",
            "roc auc",
            "class scores",
            "confusion matrix",
        ):
            assert metric in caplog.text

        options = [
            "--clean",
            clean_dir,
            "--model",
            f"{training_dir}/model",
            "--output",
            forecast_dir,
        ]
        assert cli.main(["forecast", *options]) == 0
        assert set(pq.read_table(forecast_dir)["district"].to_pylist()) == {
            "Chennai",
            "Salem",
        }
