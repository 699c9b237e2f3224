"""Tests for extract schemas, snapshots, keyed tables, sorted files and the shared scratch directory."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from cohortloom.functions.levels import with_column_metadata
from cohortloom.operators.reshape import literal_table
from cohortloom.scratch import shared_folder
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.sources.schemas import SchemaError, conform_to_schema
from cohortloom.sources.snapshots import MissingSnapshotError, Snapshots
from cohortloom.sources.sorted_files import save_sorted
from tests.support.compare import assert_rows
from tests.support.faults import stopping_at, get_file_mtimes

MONDAY = dt.date(2025, 1, 6)
TUESDAY = dt.date(2025, 1, 7)


def pairs(spark, *rows):
    return literal_table(spark, rows, "key string, value int")


def test_conform_to_schema_casts_columns_or_raises(spark):
    df = literal_table(
        spark, [("x", 12345678.0, 7)], "extra string, mrn double, age int"
    )
    assert_rows(
        conform_to_schema(df, {"age": "double", "mrn": "string"}, "people"),
        [(7.0, "12345678")],
    )
    with pytest.raises(SchemaError, match="people lacks the columns: sex, race"):
        conform_to_schema(
            df, {"sex": "string", "mrn": "string", "race": "string"}, "people"
        )
    with pytest.raises(SchemaError, match="people.extra is string, but must be double"):
        conform_to_schema(df, {"extra": "double"}, "people")


def test_save_overwrites_only_same_date_snapshot(spark, tmp_path):
    monday, tuesday = (
        Snapshots(spark, str(tmp_path), date) for date in (MONDAY, TUESDAY)
    )
    annotated_df = with_column_metadata(
        pairs(spark, ("a", 1)), {"key": ["b", "a"]}, {"key": "Key"}
    )
    monday.save("table", annotated_df)
    tuesday.save("table", pairs(spark, ("b", 2)))
    tuesday.save("table", pairs(spark))
    assert tuesday.dates("table") == [MONDAY, TUESDAY]
    assert tuesday.load("table").isEmpty()
    assert tuesday.load("table", MONDAY).schema == annotated_df.schema
    assert_rows(monday.load("table"), [("a", 1)])


def test_save_by_date_preserves_other_partitions(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    snapshots.save_by_date(
        "table",
        literal_table(spark, [(MONDAY, 1), (TUESDAY, 2)], "day date, value int"),
        "day",
    )
    snapshots.save_by_date(
        "table", literal_table(spark, [(TUESDAY, 3)], "day date, value int"), "day"
    )
    assert [
        snapshots.load("table", date).collect() for date in snapshots.dates("table")
    ] == [[(1,)], [(3,)]]
    assert all(
        str(MONDAY) in path for path in snapshots.load("table", MONDAY).inputFiles()
    )


def test_loading_missing_or_partially_written_snapshot_raises(spark, tmp_path):
    Snapshots(spark, str(tmp_path), MONDAY).save("table", pairs(spark, ("a", 1)))
    tuesday = Snapshots(spark, str(tmp_path), TUESDAY)
    with stopping_at(str(TUESDAY)):
        tuesday.save("table", pairs(spark, ("b", 2)))
    with pytest.raises(
        MissingSnapshotError, match="no snapshot of 2025-01-07 .*available: 2025-01-06"
    ):
        tuesday.load("table")
    with pytest.raises(SchemaError, match="lacks the columns: other"):
        tuesday.load("table", MONDAY, required=["key", "other"])


def test_upserts_replace_all_rows_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], full_every=3)
    expected = []
    batches = [
        [("a", 1), ("a", 2), (None, 3), ("z", 0)],
        [("a", 4)],
        [],
        [(None, 5), ("b", 6)],
        [("b", 7), ("b", 7)],
    ]
    for batch_id, batch in enumerate(batches):
        table.upsert(pairs(spark, *batch), f"load_{batch_id}")
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert_rows(table.read(), expected)
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(pairs(spark, ("a", 1)), "first")
    with stopping_at("second"):
        table.upsert(pairs(spark, ("a", 2)), "second")
    assert_rows(table.read(), [("a", 1)])

    table.upsert(pairs(spark, ("a", 2)), "second")
    mtimes_before = get_file_mtimes(tmp_path)
    table.upsert(pairs(spark, ("a", 1)), "first")
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_rows(table.read(), [("a", 2)])


def test_save_sorted_file_name_order_matches_global_sort_order(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    df = spark.range(400_000).selectExpr("xxhash64(id) AS value")
    result = (
        save_sorted(snapshots, "sorted", df, ["value"]).toArrow().sort_by("position")
    )
    files = sorted(Path(snapshots.path("sorted")).glob("*.parquet"))
    stored_values = [
        value
        for file in files
        for value in pq.ParquetFile(file).read()["value"].to_pylist()
    ]
    assert len(files) > 1
    assert stored_values == sorted(stored_values) == result["value"].to_pylist()
    assert result["position"].to_pylist() == list(range(1, 400_001))


def test_scratch_dir_uses_checkpoint_config_or_falls_back_to_warehouse():
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    base_conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse/"}
    shared_folder(SimpleNamespace(sparkContext=context, conf=base_conf))
    shared_folder(
        SimpleNamespace(
            sparkContext=context,
            conf=base_conf | {"spark.checkpoint.dir": "hdfs:///shared"},
        )
    )
    assert checkpoint_dirs == ["hdfs:///warehouse/_scratch", "hdfs:///shared"]


def test_local_scratch_dir_is_rejected_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(ValueError, match="all executors share"):
        shared_folder(
            SimpleNamespace(
                sparkContext=context,
                conf={"spark.sql.warehouse.dir": "file:/home/warehouse"},
            )
        )
