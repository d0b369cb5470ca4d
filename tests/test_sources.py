"""Tests for table I/O, including missing inputs, unsafe overwrites and interrupted writes."""

from __future__ import annotations

import csv
import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from feverline import schemas
from feverline.errors import (
    MissingInputError,
    SchemaError,
    SettingError,
    UnsafeOutputError,
)
from feverline.sources import files, lookups, scratch, tables
from feverline.sources.deliveries import read_lines
from feverline.sources.stored import MergeOnReadTable, StoredTable
from tests.building import collect_column, make_df

NOTES_SCHEMA = {
    "record_id": "bigint",
    "note": "string",
    "size": "double",
    "day": "date",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    "NA",
    " padded\t",
    'a "b", c',
    "one\r\ntwo\rthree\n",
    "\\",
    "#",
    "ū" * 100_000,
]


@pytest.fixture
def notes(spark):
    sizes = [
        None,
        0.1 + 0.2,
        5e-324,
        -1.7976931348623157e308,
        2e23,
        1 / 3,
        0.0,
        1.0,
        2.0,
    ]
    rows = [
        (i, text, sizes[i], date(1678 + i, 2, 28))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return make_df(spark, "record_id bigint, note string, size double, day date", rows)


def test_csv_round_trip_is_lossless_after_overwrite(spark, notes, tmp_path):
    tables.write_csv(notes.union(notes), str(tmp_path))
    tables.write_csv(notes, str(tmp_path))
    assert (
        sorted(tables.read_csv(spark, str(tmp_path), NOTES_SCHEMA).collect())
        == notes.collect()
    )


def test_read_csv_parses_null_tokens_when_enabled(spark, notes, tmp_path):
    tables.write_csv(notes, str(tmp_path))
    df = tables.read_csv(spark, str(tmp_path), NOTES_SCHEMA, null_tokens=True)
    assert collect_column(df, "note") == [None, None, None, *EDGE_CASE_TEXTS[3:]]


def test_null_tokens_are_always_null_in_numeric_and_date_columns(spark, tmp_path):
    (tmp_path / "notes.csv").write_text(
        "record_id,note,size,day,mon\n1,NA,NA,None,3.0\n"
    )
    df = tables.read_table(
        spark, str(tmp_path), NOTES_SCHEMA, optional={"mon": "int", "year": "int"}
    )
    assert df.collect() == [(1, "NA", None, None, 3)]


def test_csv_output_is_readable_by_standard_parser(notes, tmp_path):
    tables.write_csv(notes.coalesce(1), str(tmp_path))
    with next(tmp_path.glob("part-*")).open(newline="", encoding="utf-8") as file:
        assert [row["note"] for row in csv.DictReader(file)] == [
            text or "" for text in EDGE_CASE_TEXTS
        ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quote", ["", '"'])
def test_external_csv_columns_are_resolved_by_name(spark, tmp_path, line_end, quote):
    content = f"Area_sq_km,extra,population,{quote}district{quote}\n4,x,100,{quote}Alder{quote}\n"
    (tmp_path / "census.csv").write_text(content, newline=line_end)
    assert lookups.read_census(spark, str(tmp_path)).collect() == [("Alder", 100, 4)]


def test_read_table_raises_on_missing_input_or_columns(spark, notes, tmp_path):
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(MissingInputError, match="no input at"):
            tables.read_table(spark, str(path), NOTES_SCHEMA)
    tables.write_parquet(notes, str(tmp_path))
    with pytest.raises(SchemaError, match="district, population, area_sq_km"):
        tables.read_table(spark, str(tmp_path), schemas.CENSUS)


def test_write_refuses_to_overwrite_unrelated_files_or_own_input(notes, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(UnsafeOutputError):
            tables.write_csv(notes, str(path))
    assert (tmp_path / "thesis.txt").read_text() == "keep me"

    stored_df = tables.write_parquet(notes, str(tmp_path / "my notes"))
    with pytest.raises(UnsafeOutputError, match="also an input"):
        tables.write_parquet(stored_df.filter("size > 0"), str(tmp_path / "my notes"))
    assert stored_df.count() == len(EDGE_CASE_TEXTS)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    contents = {
        "a.csv": [f"line {i}" for i in range(3000)],
        "b.csv.gz": ["first", "", "third"],
    }
    (tmp_path / "a.csv").write_text(
        "\r\n".join(contents["a.csv"]), encoding="utf-8-sig"
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(contents["b.csv.gz"]).encode())
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    lines = sorted(read_lines(session, str(tmp_path)).collect())
    assert [line.line_id for line in lines] == list(range(1, 3004))
    assert [
        (Path(line.file_name).name, line.line_no, line.line_text) for line in lines
    ] == [
        (name, line_no, text)
        for name in contents
        for line_no, text in enumerate(contents[name], 1)
    ]


def test_built_in_lookups_are_consistent(spark):
    allowed = {row.district for row in lookups.read_allowed_districts(spark).collect()}
    corrections = dict(lookups.read_spellings(spark).collect())
    census = [row.district for row in lookups.read_census(spark).collect()]
    assert (len(allowed), len(census)) == (38, 25)
    assert (
        set(corrections.values()) | {corrections.get(name, name) for name in census}
        <= allowed
    )


def test_temp_paths_use_checkpoint_dir_and_require_it_on_clusters(spark):
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {scratch.CHECKPOINT_SETTING: "hdfs://shared/"}
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs://shared/"
    assert scratch.create_temp_path(spark, "x").startswith(
        f"{scratch.get_checkpoint_dir(spark)}/feverline-"
    )
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        scratch.create_temp_path(make_cluster_session({}), "x")


class TestStoredTable:
    COLUMNS = "part int, key string, value int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path), self.COLUMNS, partition_by="part")
        assert table.read().isEmpty()
        self.upsert(table, (1, "a", 1), (1, "b", 1), (2, "c", 1))
        return table

    def upsert(self, table, *rows):
        table.upsert(make_df(table.spark, self.COLUMNS, rows), ["key"])

    def values(self, table):
        return sorted((row.key, row.value) for row in table.read().collect())

    def test_upsert_rewrites_only_affected_partitions(self, table, tmp_path):
        unaffected_files = set((tmp_path / "current" / "part=2").iterdir())
        self.upsert(table, (1, "b", 2), (3, "d", 2))
        assert self.values(table) == [("a", 1), ("b", 2), ("c", 1), ("d", 2)]
        assert set((tmp_path / "current" / "part=2").iterdir()) == unaffected_files
        assert not list((tmp_path / "staged").iterdir())

    def test_recovers_from_interrupted_publish_without_data_loss(
        self, table, monkeypatch
    ):
        def truncate_partition_and_fail(self, _staged):
            self.spark.range(0).write.mode("overwrite").parquet(
                f"{self.current_path}/part=1"
            )
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(StoredTable, "_publish", truncate_partition_and_fail)
            self.upsert(table, (1, "b", 2))
        assert self.values(table) == [("a", 1), ("b", 2), ("c", 1)]
        self.upsert(table, (1, "b", 3))
        assert self.values(table) == [("a", 1), ("b", 3), ("c", 1)]

    def test_ignores_partially_staged_update(self, table, tmp_path):
        (tmp_path / "staged" / "stopped").mkdir(parents=True)
        (tmp_path / "staged" / "stopped" / "part-0.parquet").write_text("cut short")
        assert self.values(table) == [("a", 1), ("b", 1), ("c", 1)]

    def test_failure_before_commit_leaves_table_unchanged(
        self, table, tmp_path, monkeypatch
    ):
        def fail_commit(_spark, _marker):
            raise InterruptedError

        empty_table = StoredTable(
            table.spark, str(tmp_path / "new"), self.COLUMNS, partition_by="part"
        )
        for target_table, original_values in (
            (table, self.values(table)),
            (empty_table, []),
        ):
            replacement_df = make_df(table.spark, self.COLUMNS, [(1, "lost", 9)])
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(files, "touch", fail_commit)
                target_table.replace(replacement_df)
            self.upsert(target_table, (3, "d", 2))
            assert self.values(target_table) == [*original_values, ("d", 2)]


def test_merge_on_read_defers_compaction_until_threshold(spark, tmp_path):
    def upsert(keys, value: int) -> tuple[list[int], set[Path], int]:
        table.upsert(
            make_df(spark, "key int, value int", [(key, value) for key in keys])
        )
        patch_count = (
            StoredTable(spark, str(tmp_path / "patches"), "key int").read().count()
        )
        return (
            collect_column(table.read(), "value", "key"),
            set(tmp_path.glob("base/current/*")),
            patch_count,
        )

    table = MergeOnReadTable(spark, str(tmp_path), "key int, value int", ["key"])
    _, base_files, _ = upsert(range(20), 1)
    assert upsert([0, 20], 2) == ([2, *[1] * 19, 2], base_files, 2)
    values, compacted_files, patch_count = upsert([0, 1], 3)
    assert (values, patch_count) == (
        [3, 3, *[1] * 18, 2],
        0,
    ) and compacted_files != base_files
