"""Nightly full rebuild of the mart's five tables, and standalone builds for each table."""

import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import nullcontext
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import project, union_by_name, summarize
from tallybook.functions.money import total
from tallybook.jobs import totals
from tallybook.jobs.arrivals import LEDGER_SOURCES
from tallybook.jobs.mart import (
    Mart,
    create_run_label,
    publish,
    store_ledger,
    store_roll,
)
from tallybook.mart import rates
from tallybook.mart.ledger import LEDGER_AMOUNTS
from tallybook.plans.book import LoanBook, Source
from tallybook.sources.scratch import materialize
from tallybook.sources.stored import Label, StoredTable

log = logging.getLogger(__name__)

RATE_SOURCES = (*LEDGER_SOURCES, "repayment_schedule")
ROLL_SOURCES = (*RATE_SOURCES, "loan_account", "snapshot_loan_account", "calendar")

# The column used to report each published table's date range.
DATE_COLUMNS = {
    "exp_pmt_dts_temp": "exp_pmt_dt",
    "int_rate_temp_perm_rate": "chng_dt",
    "int_rate_history": "start_dt",
    "loan_transactions": "loan_transaction_date",
    "daily_bal_roll": "snapshot_dt",
}


def load_validated_book(
    spark: SparkSession,
    source: Source,
    tables: Collection[str],
    run_date: date | None = None,
) -> LoanBook:
    """Load the loan book and validate the schemas of ``tables``, so that missing columns are not read as nulls."""
    book = LoanBook.of(spark, source, run_date)
    book.sources.verify(tables)
    return book


def nightly_rebuild(
    spark: SparkSession,
    source: Source,
    run_date: date | None = None,
    target: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Rebuild all five tables from the sources and return each stored table's size and date range."""
    mart = Mart(spark, target)
    rebuild(LoanBook.of(spark, source, run_date), mart, resume=resume)
    return describe_mart(mart)


def rebuild(
    book: LoanBook, mart: Mart, *, resume: bool = False, through: str | None = None
) -> list[str]:
    """Write the tables in dependency order, publish them atomically, and return the names of those written.

    Sources are validated before anything is written. With ``through``, the run stops after the named table and
    publishes nothing. Each completed table is labelled with its run. With ``resume``, the previous run is resumed
    and its completed tables are skipped, provided the run date and rules match.
    """
    book.sources.verify(ROLL_SOURCES)
    written_tables = []
    with nullcontext(mart.draft(resume)) if through else mart.together(resume) as draft:
        run_label, previous_label = create_run_label(book), draft.ledger.label or {}
        if resume and all(
            previous_label.get(key) == run_label[key] for key in ("run_date", "rules")
        ):
            run_label = {key: previous_label[key] for key in run_label}
        for table, write in _iter_build_steps(book, draft):
            if (table.label or {}).get("run_id") == run_label["run_id"]:
                log.info("Keeping %s, which this run has already finished", table.name)
            else:
                write(run_label)
                written_tables.append(table.name)
            if table.name == through:
                break
    return written_tables


def _iter_build_steps(
    book: LoanBook, mart: Mart
) -> Iterator[tuple[StoredTable, Callable[[Label], None]]]:
    """Yield each table with a writer that takes a run label. Later steps read the tables written by earlier ones."""

    def make_step(
        table: StoredTable, build: Callable[[], DataFrame]
    ) -> tuple[StoredTable, Callable[[Label], None]]:
        return table, lambda run_label: table.replace(build(), run_label)

    get_staged_book = cache(lambda: book.staging("edits"))
    yield mart.ledger, lambda run_label: store_ledger(
        get_staged_book(), mart, run_label
    )
    yield make_step(mart.eves, lambda: book.eves)
    stored_inputs = {"ledger": mart.ledger.read(), "eves": mart.eves.read()}
    get_rate_changes = cache(
        lambda: materialize(
            book.using(**stored_inputs, edits=get_staged_book().edits).rate_changes,
            "rate_changes",
        )
    )
    yield make_step(
        mart.permanent_rates, lambda: rates.permanent_changes(get_rate_changes())
    )
    yield make_step(mart.rate_history, lambda: rates.rate_intervals(get_rate_changes()))
    yield mart.roll, partial(
        store_roll,
        book.using(**stored_inputs, rate_history=mart.rate_history.read()),
        mart,
    )


def describe_mart(mart: Mart) -> DataFrame:
    """Return each published table's row count, loan count and date range, without scanning the roll."""
    mart = mart.pinned()

    def describe_table(table: StoredTable) -> DataFrame:
        date_column = DATE_COLUMNS[table.name]
        counts = {"row_count": "count(*)", "loan_count": "count(DISTINCT loan_id)"}
        aggregations = {
            **counts,
            "first_dt": f"min({date_column})",
            "last_dt": f"max({date_column})",
        }
        stats = (
            totals.recorded(table)
            if table is mart.roll
            else summarize(table.read(), [], **aggregations)
        )
        return project(stats, f"'{table.name}' AS table_name", *aggregations)

    return union_by_name(*map(describe_table, mart.published))


def build_loan_transactions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the daily ledger, bucketed by loan, and return its rows."""
    mart = Mart(spark, target)
    store_ledger(load_validated_book(spark, source, LEDGER_SOURCES), mart)
    return mart.ledger.read()


def compute_loan_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate unreversed ledger rows per loan. On the stored ledger this needs no shuffle, even after merges."""
    return summarize(
        ledger.where("revs_flag = 0"),
        ["loan_id"],
        ledger_days="count(*)",
        first_dt="min(loan_transaction_date)",
        last_dt="max(loan_transaction_date)",
        **{amount: total(amount) for amount in LEDGER_AMOUNTS},
    )


def loan_ledger_totals(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the ledger and return `compute_loan_totals` for it, including void, old and unknown loans."""
    return compute_loan_totals(build_loan_transactions(spark, source, target))


def due_date_eves(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite and return the due-date eves: the day before each due date, when permanent rate changes are expected."""
    return publish(
        Mart(spark, target).eves,
        load_validated_book(spark, source, ["repayment_schedule"]).eves,
    )


def permanent_rate_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite and return the rate changes made on the eve of a due date, with their backdated start dates."""
    changes = load_validated_book(spark, source, RATE_SOURCES).rate_changes
    return publish(
        Mart(spark, target).permanent_rates, rates.permanent_changes(changes)
    )


def build_int_rate_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the rate history, due-date eves and permanent rate changes, and return the history."""
    mart = Mart(spark, target)
    store_rates(load_validated_book(spark, source, RATE_SOURCES), mart)
    return mart.rate_history.read()


def store_rates(book: LoanBook, mart: Mart, run_label: Label | None = None) -> None:
    """Overwrite the three rate tables atomically."""
    with mart.together() as draft:
        eves = publish(draft.eves, book.eves, run_label)
        changes = materialize(
            book.using(**{**book.given, "eves": eves}).rate_changes, "rate_changes"
        )
        draft.permanent_rates.replace(rates.permanent_changes(changes), run_label)
        draft.rate_history.replace(rates.rate_intervals(changes), run_label)


def build_rates_then_ledger(
    spark: SparkSession, source: Source, target: str
) -> DataFrame:
    """Build the rate history from the previous run's ledger, then overwrite that ledger and return the history.

    In this order, late postings reach the rates one run later. It exists to reproduce figures that were published
    that way; `nightly_rebuild` derives rate dates from the current ledger.
    """
    book = load_validated_book(spark, source, RATE_SOURCES)
    mart = Mart(spark, target)
    with mart.together() as draft:
        draft.rate_history.replace(book.using(ledger=draft.ledger.read()).rate_history)
        store_ledger(book, draft)
    return mart.rate_history.read()


def build_daily_bal_roll(
    spark: SparkSession,
    source: Source,
    run_date: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Overwrite and return the daily balance roll, which has one 30-column row per loan and day."""
    book = load_validated_book(spark, source, ROLL_SOURCES, run_date)
    mart = Mart(spark, target)
    store_roll(book, mart)
    return mart.roll.read()


def roll_control_totals(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the roll and return the control totals collected during the write."""
    mart = Mart(spark, target)
    store_roll(load_validated_book(spark, source, ROLL_SOURCES), mart)
    return totals.recorded(mart.roll)
