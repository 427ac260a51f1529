"""Tests that multi-table commits are atomic for Python and SQL readers, wherever a run is interrupted."""

from contextlib import suppress

import pytest
from pyspark.sql import SparkSession

from tallybook.sources.table_set import TableSet

TABLE_NAMES = ("first", "second")


def write(tables: TableSet, run: int, names=TABLE_NAMES) -> None:
    for name in names:
        tables.table(name).replace(
            tables.spark.range(run, run + 1, numPartitions=1), {"run": run}
        )


def get_visible_runs(tables: TableSet, *schemas: str) -> set[int]:
    """Return the run IDs visible through the table labels and the views in ``schemas``."""
    view_queries = [
        f"SELECT id FROM {schema}.{name}" for schema in schemas for name in TABLE_NAMES
    ]
    rows = (
        tables.spark.sql(" UNION ALL ".join(view_queries)).collect()
        if view_queries
        else []
    )
    assert len(rows) == len(view_queries)
    return {tables.table(name).label["run"] for name in TABLE_NAMES} | {
        row.id for row in rows
    }


def test_views_in_all_schemas_stay_current_even_if_registered_before_first_write(
    spark, tmp_path
):
    tables = TableSet(spark, f"{tmp_path}/a b")
    tables.name_in("early", TABLE_NAMES)
    write(tables, 1)
    tables.name_in("late", TABLE_NAMES)
    assert get_visible_runs(tables, "early", "late") == {1}
    write(tables, 2)
    assert get_visible_runs(tables, "early", "late") == {2}


def test_interrupted_commit_is_atomic_for_readers(spark, tmp_path, monkeypatch):
    tables = TableSet(spark, str(tmp_path))
    original_sql = SparkSession.sql
    write(tables, 0)
    tables.name_in("stopped", TABLE_NAMES)

    def commit_with_failure_at(draft: TableSet, view_number: int) -> None:
        allowed_view_updates = iter(range(1, view_number))

        def failing_sql(session, query, **kwargs):
            if query.startswith("CREATE OR REPLACE VIEW"):
                next(allowed_view_updates)
            return original_sql(session, query, **kwargs)

        with monkeypatch.context() as patch, suppress(StopIteration):
            patch.setattr(SparkSession, "sql", failing_sql)
            draft.commit()

    # Two views are prepared before the version file is written, and two are simplified after it.
    for run, expected_run in enumerate([0, 0, 3, 4, 5], 1):
        draft = tables.draft()
        write(draft, run)
        commit_with_failure_at(draft, run)
        assert get_visible_runs(tables, "stopped") == {expected_run}


def test_draft_is_isolated_resumable_and_invalidated_by_next_run(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    write(tables, 0)
    pinned_snapshot = tables.pinned()
    interrupted_draft = tables.draft()
    write(interrupted_draft, 1, TABLE_NAMES[:1])
    assert (get_visible_runs(tables), get_visible_runs(interrupted_draft)) == (
        {0},
        {0, 1},
    )
    assert tables.table(TABLE_NAMES[0]).superseded_paths() == []

    resumed_draft = tables.draft(resume=True)
    with pytest.raises(RuntimeError, match="Another run"):
        interrupted_draft.commit()
    write(resumed_draft, 1, TABLE_NAMES[1:])
    resumed_draft.commit()
    assert (get_visible_runs(tables), get_visible_runs(pinned_snapshot)) == ({1}, {0})

    write(tables.draft(), 2, TABLE_NAMES[:1])
    tables.draft().commit()
    assert get_visible_runs(tables) == {1}

    stale_draft = tables.draft()
    write(stale_draft, 3)
    write(tables, 4, TABLE_NAMES[:1])
    with pytest.raises(RuntimeError, match="Another run"):
        stale_draft.commit()
