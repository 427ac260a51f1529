"""Tests that streaming results match the batch results regardless of micro-batch boundaries and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallybook import cli
from tallybook.sources.schemas import SOURCE_SCHEMAS
from tallybook.sources.stored import StoredTable
from tallybook.sources.tables import SourceSchemaError
from tallybook.streaming import change_log, payments
from tallybook.streaming.job import SourceChangedError
from tests.books import BookBuilder, generate_messy_book
from tests.expected import ByLoan, Expected, assert_same_rows

STREAMED_TABLES = ("payment_transaction", "disbursal_transaction", "account_history")


def write_input_batch(
    builder: BookBuilder, source_dir: Path, batch_index: int, num_batches: int
) -> str:
    """Write one of ``num_batches`` slices of each streamed table to its source directory.

    Static tables are written in full with the first batch. Later files get decades-old modification times,
    as restored files may have.
    """
    for name in SOURCE_SCHEMAS if batch_index == 0 else STREAMED_TABLES:
        table = builder.table(name)
        if name in STREAMED_TABLES:
            batch_size = -(-table.num_rows // num_batches)
            table = table.slice(batch_index * batch_size, batch_size)
        (source_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        path = source_dir / f"{name}.parquet" / f"part-{batch_index}.parquet"
        pq.write_table(table, path)
        if batch_index:
            os.utime(path, (batch_index, batch_index))
    return str(source_dir)


@pytest.mark.parametrize("name", cli.STREAMS)
def test_stream_handles_out_of_order_input_restart_and_batch_replay(
    spark, tmp_path, monkeypatch, name
):
    builder = generate_messy_book(seed=3, loans=400)
    run_stream = cli.STREAMS[name]
    workspace = tmp_path / "workspace"
    source_dir = write_input_batch(builder, tmp_path / "sources", 0, 3)
    original_merge = StoredTable.merge

    def merge_then_fail(table, changes, label=None):
        original_merge(table, changes, label)
        if label:
            raise RuntimeError("stopped before the checkpoint")

    if run_stream is payments.stream_refinance_funding_match:
        run_stream(spark, source_dir, workspace)
    else:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped before the checkpoint"
        ):
            patch.setattr(StoredTable, "merge", merge_then_fail)
            run_stream(spark, source_dir, workspace)

    for batch_index in (1, 2):
        write_input_batch(builder, tmp_path / "sources", batch_index, 3)
    expected = Expected(source_dir)[name]
    assert expected.num_rows
    assert_same_rows(run_stream(spark, source_dir, workspace), expected)


def test_single_file_table_is_read_exactly_once_in_multiple_batches(
    spark, unruly_dir, unruly, tmp_path
):
    for _ in range(2):
        assert_same_rows(
            payments.stream_payment_ledger(spark, unruly_dir, tmp_path),
            unruly["stream_payment_ledger"],
        )
        assert StoredTable(spark, f"{tmp_path}/payment_ledger").label == {"batch_id": 2}


def test_stream_fails_when_single_file_table_is_rewritten(spark, tmp_path):
    builder = BookBuilder()
    original_conf = spark.conf.getAll
    builder.payment("L", "2024-03-01", 5)
    assert (
        payments.stream_payment_ledger(
            spark, builder.write(tmp_path / "sources"), tmp_path / "job"
        ).count()
        == 1
    )
    builder.payment("L", "2024-03-02", 7)
    with pytest.raises(SourceChangedError, match="payment_transaction"):
        payments.stream_payment_ledger(
            spark, builder.write(tmp_path / "sources"), tmp_path / "job"
        )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("name", "table", "column"),
    [
        ("stream_payment_ledger", "payment_transaction", "principal"),
        ("stream_rolling_collections", "loan_account", "product_id"),
    ],
)
def test_stream_fails_before_writing_when_column_is_missing(
    spark, tmp_path, name, table, column
):
    source_dir = BookBuilder().write(tmp_path / "sources")
    pq.write_table(
        BookBuilder().table(table).drop_columns(column), f"{source_dir}/{table}.parquet"
    )
    with pytest.raises(SourceSchemaError, match=column):
        cli.STREAMS[name](spark, source_dir, tmp_path / "job")
    assert not (tmp_path / "job").exists()


def test_stream_fails_when_sink_is_ahead_of_checkpoint(
    spark, unruly_dir, unruly, tmp_path
):
    ledger_df = spark.createDataFrame(unruly["stream_payment_ledger"])
    StoredTable(spark, f"{tmp_path}/payment_ledger").replace(ledger_df, {"batch_id": 7})
    with pytest.raises(Exception, match="is at batch 7"):
        payments.stream_payment_ledger(spark, unruly_dir, tmp_path)


def test_late_edits_retract_then_restore_rate_change(spark, tmp_path):
    builder = BookBuilder()
    builder.rate_edit("L", "2024-03-05 08:00", 10, 12)
    builder.rate_edit("L", "2024-03-05 12:00", 12, 10)
    builder.rate_edit("L", "2024-03-05 10:00", 12, 15)
    results_per_batch = []
    for batch_index in range(3):
        changes_df = change_log.stream_net_rate_changes(
            spark,
            write_input_batch(builder, tmp_path / "sources", batch_index, 3),
            tmp_path / "job",
        )
        results_per_batch.append(
            ByLoan(changes_df)("L", "prev_int_rate", "curr_int_rate")
        )
    assert results_per_batch == [[(10, 12)], [], [(10, 15)]]


@pytest.mark.parametrize(
    "times",
    [
        ("03-05 08:00", "03-05 09:00", "03-05 08:30", "03-05 09:30:00.000001"),
        ("03-31 23:30", "04-01 00:30", "04-01 00:00", "04-01 01:00:00.000001"),
    ],
)
def test_late_edit_merges_sessions_when_gap_is_exactly_30_minutes(
    spark, tmp_path, times
):
    builder = BookBuilder()
    for edit_time in times:
        builder.edit("L", f"2024-{edit_time}", "Note", None)
    edit_counts = []
    for batch_index in range(2):
        sessions_df = change_log.stream_account_edit_sessions(
            spark,
            write_input_batch(builder, tmp_path / "sources", batch_index, 2),
            tmp_path / "job",
        )
        edit_counts.append(
            [count for _, count in ByLoan(sessions_df)("L", "first_edit", "edit_count")]
        )
    assert edit_counts == [[1, 1], [3, 1]]
