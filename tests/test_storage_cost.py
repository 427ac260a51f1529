"""Tests for the cost of storing the roll, ledger and journal: rows sorted, rows shuffled and rows per task."""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallybook import LoanBook
from tallybook.functions.frames import derive, summarize
from tallybook.functions.money import sparse_total, total
from tallybook.jobs.journal import general_ledger_journal
from tallybook.jobs.mart import Mart, store_roll
from tallybook.mart import change_log, rates, roll
from tallybook.sources.scratch import materialize
from tallybook.sources.stored import MONTH_COLUMN, StoredTable
from tests.books import BookBuilder
from tests.expected import assert_same_rows
from tests.plans import NO_BROADCAST_CONF, get_explain_output, session_settings

NUM_LOANS = 60


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory) -> LoanBook:
    builder = BookBuilder()
    for i in range(NUM_LOANS):
        builder.loan(f"L{i}", f"2024-04-{1 + i % 30:02d}")
        builder.payment(f"L{i}", f"2024-06-{1 + i % 30:02d}", 10)
    return LoanBook.of(spark, builder.write(tmp_path_factory.mktemp("sources")))


def test_partitions_with_different_decimal_precision_are_read_as_one_type(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), dated_by="day", sums=("paid",))
    table.replace(
        spark.sql(
            "SELECT DATE'2024-01-05' AS day, CAST(-1.25 AS DECIMAL(18,2)) AS paid"
        )
    )
    high_precision_df = spark.sql(
        "SELECT DATE'2024-02-05' AS day, CAST(1e20 AS DECIMAL(28,2)) AS paid"
    )
    table.replace_months(high_precision_df, [date(2024, 2, 1)])
    for result_df in (table.read(), spark.sql(table.query())):
        assert result_df.dtypes == high_precision_df.dtypes
        assert sorted(row.paid for row in result_df.collect()) == [
            Decimal("-1.25"),
            Decimal("1e20"),
        ]


@pytest.mark.parametrize("loans", [0, 900_100, 5_400_600])
def test_task_count_is_multiple_of_parallelism_and_caps_loans_per_task(
    spark, book, monkeypatch, loans
):
    monkeypatch.setattr(type(book.sources), "loan_count", property(lambda _: loans))
    assert (
        book.tasks % spark.sparkContext.defaultParallelism == 0
        and loans / book.tasks <= 8_000
    )


def test_stored_roll_has_min_max_stats_only_for_loan_and_date_and_filters_correctly(
    spark, book, tmp_path
):
    mart = Mart(spark, tmp_path)
    store_roll(book, mart)
    path = next(Path(mart.roll.folders()[0]).glob("*/*.parquet"))
    column_chunks = pq.read_metadata(path).row_group(0).to_dict()["columns"]
    columns_with_stats = [
        chunk["path_in_schema"]
        for chunk in column_chunks
        if chunk["statistics"] and chunk["statistics"]["has_min_max"]
    ]
    assert columns_with_stats == ["loan_id", "snapshot_dt"]
    daily_df = spark.read.parquet(mart.roll.folders()[0])
    for condition in (
        "prin_pmt > 0",
        "refi_date IS NULL",
        "status = 'ACTIVE' AND loan_id = 'L7'",
    ):
        assert (
            daily_df.where(condition).count()
            == daily_df.selectExpr(f"count_if({condition})").first()[0]
            > 0
        )


def test_sparse_total_skips_zeros_and_matches_total(spark):
    values = "('zero', 0), ('unknown', NULL), ('even', 1.25), ('even', -1.25), ('wide', 0.01), ('wide', 1e20BD)"
    df = spark.sql(
        f"SELECT key, CAST(paid AS DECIMAL(28,2)) AS paid FROM VALUES {values} AS t(key, paid)"
    )
    sparse_df, expected_df = (
        summarize(df, ["key"], paid=agg_func("paid"))
        for agg_func in (sparse_total, total)
    )
    assert (sparse_df.dtypes, dict(sparse_df.collect())) == (
        expected_df.dtypes,
        dict(expected_df.collect()),
    )
    assert "FILTER (WHERE" in get_explain_output(sparse_df)


def test_merge_preserves_other_months_of_same_account(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), key=("account", MONTH_COLUMN), dated_by="day"
    )
    months_df = spark.range(66, numPartitions=1).selectExpr(
        "id", "add_months(DATE'2019-01-01', int(id)) AS day"
    )
    base_df = months_df.selectExpr(
        "*", "explode(array('a', 'b', NULL)) AS account", "0 AS version"
    )
    is_changed = "account IS NULL AND id < 2 OR account <=> 'a' AND id BETWEEN 1 AND 64"
    table.replace(base_df)
    table.merge(derive(base_df.where(is_changed), version="1"))
    for result_df in (table.read(), spark.sql(table.query())):
        assert_same_rows(result_df, derive(base_df, version=f"int({is_changed})"))


def test_classify_changes_shuffles_each_side_of_change_date_join_once(spark, book):
    changes_df = materialize(
        rates.net_changes(change_log.rate_edits(book.edits)), "changes"
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = get_explain_output(
            rates.classify_changes(changes_df, book.eves, book.bookings)
        )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(loan_id#\d+, chng_dt#", plan)) == 2
    )
