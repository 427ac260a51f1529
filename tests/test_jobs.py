"""Tests for write jobs: their output and their handling of failures, reruns and late-arriving data."""

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallybook import LoanBook, cli
from tallybook.jobs import nightly, tape, validation
from tallybook.jobs.mart import Mart
from tallybook.sources.tables import SourceSchemaError
from tests.books import BookBuilder
from tests.expected import ByLoan, assert_same_rows
from tests.plans import session_settings

LAST_CLOSE_DATE = date(2024, 6, 1)


def assert_mart_is_current(mart: Mart, expected) -> None:
    assert_same_rows(mart.ledger.read(), expected["build_loan_transactions"])
    assert_same_rows(mart.eves.read(), expected["due_date_eves"])
    assert_same_rows(mart.permanent_rates.read(), expected["permanent_rate_changes"])
    assert_same_rows(mart.rate_history.read(), expected["build_int_rate_history"])
    assert_same_rows(mart.roll.read(), expected["build_daily_bal_roll"])


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.mark.parametrize("command", [["nightly"], ["query", "loan_maturities"]])
def test_missing_column_fails_command_before_any_write(spark, tmp_path, command):
    source_dir = BookBuilder().write(tmp_path / "sources")
    pq.write_table(
        BookBuilder().table("snapshot_loan_account").drop_columns("closed_date"),
        f"{source_dir}/snapshot_loan_account.parquet",
    )
    with pytest.raises(SourceSchemaError, match="closed_date"):
        cli.main(
            [*command, "--source", source_dir, "--target", str(tmp_path / "mart")],
            spark,
        )
    assert not (tmp_path / "mart").exists()


def test_stored_roll_widens_decimal_precision_for_large_balances(spark, tmp_path):
    book = BookBuilder()
    mart = Mart(spark, tmp_path / "mart")
    book.loan("large", "2024-06-30", amount="9e15")
    book.payout("large", "2024-06-30", "9e15")
    nightly.build_daily_bal_roll(
        spark, book.write(tmp_path / "sources"), target=mart.target
    )
    balances = pq.read_table(mart.roll.folders()[0])["prin_end_bal"]
    assert (balances.type, balances.to_pylist()) == (
        pa.decimal128(28, 2),
        [Decimal("1.8e16")],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cents_overflow_fails_job_regardless_of_ansi_mode(spark, tmp_path, ansi):
    book = BookBuilder()
    book.loan("large")
    for day in range(10, 21):
        book.payout("large", f"2024-06-{day}", "9e15")
    ansi_conf = {"spark.sql.ansi.enabled": ansi}
    with session_settings(spark, ansi_conf), pytest.raises(
        Exception, match="OVERFLOW|too large"
    ):
        cli.QUERIES["principal_roll"](spark, book.write(tmp_path)).collect()


def test_loan_tape_is_partitioned_by_entity_and_supersedes_previous_delivery(
    spark, tmp_path, capsys
):
    # Synthetic entity names that could collide or be mangled in partition paths or CSV.
    entities = [None, "", " ", "007", "a/b", "a_b", 'Crédito "日月",\n', "unassigned"]
    book = BookBuilder()
    mart = Mart(spark, tmp_path / "mart")
    cutoff = date(2024, 5, 31)
    assert tape.loan_tape_export(
        spark, book.write(tmp_path / "empty"), cutoff, mart.target
    ).isEmpty()
    previous_dir = tape.get_delivery_path(mart, cutoff)

    for index, entity in enumerate(entities * 2):
        book.loan(f"L{index}", "2024-05-01", legal_entity=entity)
    exported = ByLoan(
        tape.loan_tape_export(
            spark, book.write(tmp_path / "sources"), cutoff, mart.target
        )
    )
    assert [exported(f"L{index}", "legal_entity") for index in range(16)] == [
        [(entity,)] for entity in entities * 2
    ]
    delivery_dir = Path(tape.get_delivery_path(mart, cutoff))
    assert len(list(delivery_dir.glob("tape/recipient=*"))) == len(entities)
    lines_per_file = [
        path.read_text().splitlines(keepends=True)
        for path in delivery_dir.glob("control_totals/*/*.csv")
    ]
    totals = [
        [(row["loan_count"], row["prin_end_bal"]) for row in csv.DictReader(lines)]
        for lines in lines_per_file
    ]
    assert totals == [[("2", "2000.00")]] * len(entities)

    cli.main(["superseded", "--target", mart.target], spark)
    assert (
        previous_dir in capsys.readouterr().out.splitlines()
        and Path(previous_dir).exists()
    )


def test_rate_start_dates_from_stale_ledger_are_corrected_on_next_run(spark, tmp_path):
    builder = BookBuilder()
    builder.loan("late", "2024-03-01")
    builder.payment("late", "2024-03-05", 5, createddate="2024-06-15")
    builder.rate_edit("late", "2024-03-09", 30, 20)
    book = LoanBook.of(spark, builder.write(tmp_path / "sources"))
    mart = Mart(spark, tmp_path / "mart")
    mart.ledger.replace(book.as_run_on(LAST_CLOSE_DATE).ledger)
    first_run_df, second_run_df = (
        nightly.build_rates_then_ledger(spark, book, mart.target) for _ in range(2)
    )
    assert (first_run_df.first().start_dt, second_run_df.first().start_dt) == (
        date(2024, 3, 2),
        date(2024, 3, 6),
    )
    assert_same_rows(mart.ledger.read(), book.ledger)


def test_validation_quarantines_full_record_for_each_failed_check(spark, tmp_path):
    book = BookBuilder()
    book.loan("known")
    book.payment("known", "2024-06-02", 5)
    for _ in range(3):
        book.payment("stranger", "2024-06-02", -5, payment_id=77)
    validation.source_validation(
        spark, book.write(tmp_path / "sources"), tmp_path / "mart"
    )
    quarantined = (
        Mart(spark, tmp_path / "mart").table("source_quarantine").read().collect()
    )
    assert {row.check_name: row.bad_rows for row in quarantined} == {
        "unknown_loan": 3,
        "negative_amount": 3,
        "repeat": 2,
    }
    assert all(
        row.table_name == "payment_transaction" and '"payment_id":77' in row.record
        for row in quarantined
    )


def test_cli_writes_each_query_to_table_of_same_name(
    spark, unruly_dir, unruly, tmp_path
):
    query_names = ["build_loan_dimension", "audit_loan_sample"]
    cli.main(
        [
            "query",
            *query_names,
            "--source",
            unruly_dir,
            "--target",
            str(tmp_path),
            "--run-date",
            "2024-07-01",
        ],
        spark,
    )
    for name in query_names:
        assert_same_rows(Mart(spark, tmp_path).table(name).read(), unruly[name])
