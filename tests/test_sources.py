"""Tests for source validation, scratch storage and stored tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import to_date

from tallybook import Sources
from tallybook.sources import stored
from tallybook.sources.scratch import create_scratch_folder
from tallybook.sources.stored import DELETED_COLUMN, StoredTable
from tallybook.sources.table_set import TableSet
from tallybook.sources.tables import SourceSchemaError
from tests.books import BookBuilder
from tests.expected import assert_same_rows


def rows(spark, values: str, columns: str = "key, value"):
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({columns})").coalesce(1)


def read_sorted_rows(table: StoredTable) -> list[tuple]:
    return sorted(map(tuple, table.read().select("key", "value").collect()), key=str)


def test_verify_reports_all_schema_errors(spark, tmp_path):
    contacts = (
        BookBuilder().table("contact").drop_columns(["customer_id", "ambassador_id"])
    )
    pq.write_table(
        contacts.append_column("customer_id", pa.array([], pa.int32())),
        tmp_path / "contact.parquet",
    )
    with pytest.raises(SourceSchemaError) as exc_info:
        Sources(spark, str(tmp_path)).verify(["calendar", "contact"])
    assert str(exc_info.value).split("; ") == [
        "table calendar is missing",
        "contact.customer_id should be string but is int",
        "contact.ambassador_id should be string but is missing",
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    scratch_dir = create_scratch_folder(spark, "test")
    assert scratch_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=fake_context, conf={}), "test"
        )


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace(rows(spark, "('a', 1)"))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("key", "value + 1 AS value"), {"run": 2})
    assert (read_sorted_rows(table), table.label) == ([("a", 2)], {"run": 2})
    assert snapshot_df.first().value == 1
    assert [Path(path).name[:16] for path in table.superseded_paths()] == [
        "layer-0000000001",
        "0000000001.json",
    ]


def test_superseded_paths_exclude_in_progress_writes_and_unrelated_files(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path))
    table.replace(rows(spark, "('a', 1)"))
    (tmp_path / "layer-0000000002-unfinished").mkdir()
    (tmp_path / "notes.txt").touch()
    assert table.superseded_paths() == []


def test_view_reflects_every_write_and_can_be_reregistered_in_new_session(
    spark, tmp_path
):
    def create_dated_df(values: str):
        return rows(spark, values, f"key, value, day, {DELETED_COLUMN}").withColumn(
            "day", to_date("day")
        )

    def assert_view_matches_table(session=spark):
        assert_same_rows(session.sql("SELECT * FROM named.`odd_table`"), table.read())

    tables = TableSet(spark, f"{tmp_path}/a b")
    table = tables.table("odd_table", key=("key",), dated_by="day")
    table.replace(
        create_dated_df("('a', 1, '2024-01-01', false)")
        .where("false")
        .drop(DELETED_COLUMN)
    )
    tables.name_in("named", [table.name])
    assert_view_matches_table()
    table.replace(
        create_dated_df(
            "('a', 1, '2024-01-01', false), ('b', 1, '2024-02-01', false)"
        ).drop(DELETED_COLUMN)
    )
    assert_view_matches_table()
    table.merge(
        create_dated_df("('b', 0, '2024-02-01', true), ('c', 2, '2024-02-02', false)")
    )
    assert_view_matches_table()
    assert read_sorted_rows(table) == [("a", 1), ("c", 2)]

    version_files = sorted(Path(tables.path, "runs/versions").iterdir())
    spark.sql("DROP SCHEMA named CASCADE")
    other_session = spark.newSession()
    TableSet(other_session, tables.path).name_in("named", [table.name])
    assert_view_matches_table(other_session)
    assert sorted(Path(tables.path, "runs/versions").iterdir()) == version_files


def test_merge_rejects_schema_changes(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=("key",))
    table.replace(rows(spark, "('a', 1)"))
    with pytest.raises(ValueError, match="columns"):
        table.merge(rows(spark, "('a', 'one')"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(rows(spark, "('a', 1)"), {"run": 1})
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(100).selectExpr(
                "'b' AS key", "if(id = 99, raise_error('halfway'), 2) AS value"
            ),
            {"run": 2},
        )
    assert (read_sorted_rows(table), table.label) == ([("a", 1)], {"run": 1})


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_merge_upserts_deletes_and_restores_keys_then_compacts(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(stored, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(stored, "MAX_CHANGE_LAYERS", 3)
    table = StoredTable(spark, str(tmp_path), key=("key",))
    table.replace(rows(spark, "('a', 1), ('b', 1), ('kept', 1), (NULL, 1)"))
    table.merge(
        rows(
            spark,
            "('a', 2, false), ('a', 3, false), ('b', 0, true), (NULL, 2, false)",
            f"key, value, {DELETED_COLUMN}",
        )
    )
    assert read_sorted_rows(table) == [("a", 2), ("a", 3), ("kept", 1), (None, 2)]
    table.merge(rows(spark, "('a', 4), ('b', 4)"))
    assert read_sorted_rows(table) == [("a", 4), ("b", 4), ("kept", 1), (None, 2)]
    table.merge(rows(spark, "('c', 5)"), {"batch_id": 3})
    assert read_sorted_rows(table) == [
        ("a", 4),
        ("b", 4),
        ("c", 5),
        ("kept", 1),
        (None, 2),
    ]
    assert (len(table.folders()), table.label) == (1, {"batch_id": 3})


def test_replace_months_discards_earlier_merges_into_replaced_partitions(
    spark, tmp_path
):
    def create_dated_df(values: str):
        return rows(spark, values, "key, value, day").selectExpr(
            "key", "value", "date(day) AS day"
        )

    table = StoredTable(spark, str(tmp_path), key=("key",), dated_by="day")
    table.replace(
        create_dated_df(
            "('jan', 1, '2024-01-31'), ('feb', 1, '2024-02-01'), ('mar', 1, '2024-03-01')"
        )
    )
    table.merge(create_dated_df("('jan', 2, '2024-01-31'), ('late', 2, '2024-02-02')"))
    table.replace_months(
        create_dated_df("('feb', 3, '2024-02-29'), ('ignored', 3, '2024-01-01')"),
        [date(2024, 2, 9), date(2024, 3, 1)],
    )
    assert read_sorted_rows(table) == [("feb", 3), ("jan", 2)]
    assert [path.name for path in Path(table.folders()[-1]).glob("month_start=*")] == [
        "month_start=2024-02-01"
    ]
