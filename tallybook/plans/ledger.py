"""Intermediate stages of the ledger pipeline."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import derive, project
from tallybook.functions.money import cast_total
from tallybook.mart import change_log, endings, ledger
from tallybook.operators.skew import repeat_rows
from tallybook.plans.book import LoanBook, Source

DEFAULT_CUTOFF = datetime(2024, 6, 1, tzinfo=UTC)


def payment_split(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each payment and its reversal as a regular, refinance or recovery amount."""
    return ledger.split_payments(
        LoanBook.of(spark, source).sources["payment_transaction"]
    )


def log_charge_offs(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct charge-offs from the change log, with one row for each time the ledger would count them."""
    history = LoanBook.of(spark, source).sources["account_history"]
    return project(
        repeat_rows(
            change_log.extract_ledger_events(
                change_log.filter_field_edits(history, *change_log.CHARGE_OFF_FIELDS)
            )
        ),
        "loan_id",
        charge_off_date="event_dt",
        prin_charge_off="prin_chrg_off",
        int_charge_off="int_chrg_off",
        bankruptcy_flag="bankruptcy_flag",
    )


def interest_waivers(
    spark: SparkSession, source: Source, zone: str = change_log.LENDER_TIME_ZONE
) -> DataFrame:
    """Extract interest waivers from the change log, using the local date in time zone ``zone``."""
    return change_log.extract_waivers(
        LoanBook.of(spark, source).sources["account_history"], zone
    )


def kept_other_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return principal reductions, each day's latest reschedule and each loan's latest charge-off."""
    return ledger.filter_servicing_transactions(
        LoanBook.of(spark, source).sources["other_transaction"]
    )


def servicing_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return posted adjustments, waivers and the charge-offs recorded only in the change log."""
    return repeat_rows(LoanBook.of(spark, source).servicing_events).drop(
        "copy_index", "true_copies"
    )


def cleared_disbursals(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleared disbursals, gross and net of fees."""
    return ledger.disbursal_entries(
        LoanBook.of(spark, source).sources["disbursal_transaction"]
    )


def ledger_movements(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger's line items, for tracing an aggregate back to its transaction types."""
    sources = LoanBook.of(spark, source).sources
    events = derive(servicing_events(spark, source), copies="1L")
    return project(
        ledger.movements(
            sources["payment_transaction"], events, sources["disbursal_transaction"]
        ),
        *ledger.LEDGER_KEY,
        "tran_type",
        bankruptcy_flag="coalesce(bankruptcy_flag, 0)",
        **{
            amount_col: cast_total(f"coalesce({amount_col}, 0)")
            for amount_col in ledger.LEDGER_AMOUNTS
        },
    )


def ledger_as_known(
    spark: SparkSession, source: Source, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the ledger as of ``cutoff``, excluding postings and reversals that arrived later."""
    book = LoanBook.of(spark, source)
    return book.over(book.sources.as_known(cutoff)).ledger


def last_event_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest charge-off, refinance and payment dates, reversed or not, for each loan that has any."""
    event_dates = endings.event_dates(
        LoanBook.of(spark, source).bookings.where("loan_id IS NOT NULL")
    )
    loans_with_events = event_dates.where(
        f"coalesce({', '.join(endings.EVENT_DATES)}) IS NOT NULL"
    )
    return loans_with_events.withColumnRenamed("charge_off_date", "co_date")
