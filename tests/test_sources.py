"""Tests for the warehouse, scratch storage, and CSV and JSON I/O."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, raise_error

from daybook.schemas import HEART_DAYS, Table
from daybook.sources import text_files
from daybook.sources.filesystem import exists
from daybook.sources.scratch import materialize, scratch_space, shared_folder
from daybook.sources.warehouse import Warehouse, append, overwrite, upsert, withdraw
from tests.support.compare import assert_rows
from tests.support.hostile import TEXTS
from tests.support.tables import day, make_df

NOTES = Table(
    "notes",
    {"shelf": "string", "id": "int", "text": "string"},
    ("shelf", "id"),
    ("shelf",),
)
OTHER = Table("other", NOTES.columns)


@pytest.fixture
def warehouse(spark, output_dir):
    return Warehouse(spark, output_dir)


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(
        spark, NOTES, (dict(zip(NOTES.columns, row)) for row in rows)
    )


def test_unwritten_table_reads_as_empty(warehouse, notes):
    assert not warehouse.holds(NOTES)
    assert warehouse.read(NOTES).dtypes == list(NOTES.columns.items())
    warehouse.commit(overwrite(NOTES, notes()))
    assert warehouse.holds(NOTES)
    assert_rows(warehouse.read(NOTES), [])


def test_partition_values_round_trip_unchanged(warehouse, notes):
    rows = [
        (shelf, 1, None)
        for shelf in ("", "0012", "1e3", "body/fat", "a=b %20", "2023-01-01")
    ]
    warehouse.commit(overwrite(NOTES, notes(*rows)))
    assert_rows(warehouse.read(NOTES), rows)


def test_changes_apply_in_commit_order(warehouse, notes):
    warehouse.commit(
        overwrite(
            NOTES, notes(("a", 1, "x"), ("a", 1, "y"), ("a", 2, "x"), ("b", 1, "x"))
        )
    )
    warehouse.commit(
        upsert(NOTES, notes(("a", 1, "z"))), withdraw(NOTES, notes(("a", 2, "")))
    )
    assert_rows(warehouse.read(NOTES), [("a", 1, "z"), ("b", 1, "x")])
    warehouse.commit(append(NOTES, notes(("a", 2, "back"), ("a", 1, "more"))))
    expected = [("a", 1, "z"), ("a", 1, "more"), ("a", 2, "back"), ("b", 1, "x")]
    assert_rows(warehouse.read(NOTES), expected)

    warehouse.compact(NOTES)
    assert_rows(warehouse.read(NOTES), expected)
    assert len(warehouse.unused_folders(NOTES)) == 4


def test_reader_snapshot_is_isolated_from_overwrite(warehouse, notes):
    warehouse.commit(overwrite(NOTES, notes(("a", 1, "old"))))
    snapshot_df = warehouse.read(NOTES)
    warehouse.commit(overwrite(NOTES, snapshot_df.withColumn("text", lit("new"))))
    assert_rows(snapshot_df, [("a", 1, "old")])
    assert_rows(warehouse.read(NOTES), [("a", 1, "new")])


def test_commit_is_atomic_when_one_write_fails(warehouse, notes):
    warehouse.commit(overwrite(NOTES, notes(("a", 1, "old"))), label="first")
    failing_df = warehouse.read(NOTES).withColumn(
        "text", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.commit(
            overwrite(NOTES, notes(("a", 1, "new"))),
            append(OTHER, failing_df),
            label="second",
        )
    assert_rows(warehouse.read(NOTES), [("a", 1, "old")])
    assert warehouse.has_committed("first")
    assert not warehouse.has_committed("second")
    assert len(warehouse.unused_folders(NOTES)) == 1


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(shared_folder(spark).removeprefix("file:") in file for file in files)


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@given(
    st.lists(
        st.text(st.sampled_from("a ,\"\\\t\r\n#\0'é🎿[]"), max_size=6), min_size=20
    )
)
def test_arbitrary_text_round_trips_through_csv_and_json(
    spark, tmp_path, generated_texts
):
    table = Table(
        "texts",
        {"first": "string", "id": "int", "all": "array<string>", "last": "string"},
    )
    texts = list(enumerate([*generated_texts, *TEXTS]))
    df = make_df(
        spark,
        table,
        ({"first": t, "id": n, "all": [t, None], "last": t} for n, t in texts),
    )
    csv_dir = str(tmp_path / "csv")
    json_dir = str(tmp_path / "json")

    text_files.write_json(df, json_dir, "overwrite")
    assert_rows(
        text_files.read_json(spark, json_dir, table),
        [(t, n, [t, None], t) for n, t in texts],
    )
    text_files.write_csv(df, csv_dir, "overwrite")
    expected = [(t or None, n, [t, None], t or None) for n, t in texts]
    assert_rows(text_files.read_csv(spark, csv_dir, table), expected)


def write_files(folder: Path, **contents: str) -> str:
    for name, content in contents.items():
        (folder / f"{name}.csv").write_text(content)
    return str(folder)


def test_csv_columns_are_resolved_by_header_per_export(spark, tmp_path):
    parent_dir = write_files(
        tmp_path, one="shelf,id,text\na,1,x\n", two="text,extra,id,shelf\r\ny,?,2,b\r\n"
    )
    assert_rows(
        text_files.read_csv_folders(spark, parent_dir, NOTES),
        [("a", 1, "x"), ("b", 2, "y")],
    )


def test_exports_with_same_header_share_one_scan(spark, tmp_path):
    for index in range(1000):
        (folder := tmp_path / f"account={index} é+b, 5%").mkdir()
        write_files(folder, rows=f"shelf,id,text\na,{index},x\n", empty="")
    (tmp_path / "nothing yet").mkdir()
    write_files(tmp_path, other="id,text,shelf\n-1,x,a\n")
    df = text_files.read_csv_folders(spark, str(tmp_path), NOTES)
    assert df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2
    assert_rows(df, [("a", index, "x") for index in range(-1, 1000)])


def test_read_csv_raises_on_mismatched_headers_within_export(spark, tmp_path):
    folder = write_files(
        tmp_path, one="shelf,id,text\na,1,x\n", two="text,id,shelf\ny,2,b\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        text_files.read_csv(spark, folder, NOTES).collect()


def test_read_csv_maps_source_headers_in_single_owner_export(spark, tmp_path):
    content = (
        "id,date,Fat Burn,Cardio,Peak,restingHeartRate\n-5,2023-07-01,30.0,2.0,0.0,\n"
    )
    df = text_files.read_csv(
        spark, write_files(tmp_path, heart=content), HEART_DAYS, {"owner_id": "9"}
    )
    assert_rows(df, [(-5, 9, day("07-01"), 30.0, 2.0, 0.0, None)])


def test_read_json_raises_on_schema_mismatch(spark, tmp_path):
    (tmp_path / "lines.json").write_text('{"id": 1}\n{"id": "one"}\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        text_files.read_json(spark, str(tmp_path), NOTES).collect()


def test_scratch_space_cleans_up_only_its_own_files_even_on_failure(spark):
    outer_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch_space(spark) as materialize_temp:
        (file,) = materialize_temp(spark.range(3).repartition(1)).inputFiles()
        assert exists(spark, file)
        raise ZeroDivisionError
    assert not exists(spark, file)
    assert outer_df.count() == 3
