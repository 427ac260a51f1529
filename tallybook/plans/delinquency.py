"""Queries for each stage of the loan status and days-past-due calculation."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import derive, project, hint_sort_merge, summarize
from tallybook.functions.money import columns_from_cents
from tallybook.mart import delinquency, roll
from tallybook.plans.book import LoanBook, Source


def billing_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return numbered billing periods, each with the latest version of its instalment."""
    return project(
        LoanBook.of(spark, source).periods, "loan_id", *delinquency.PERIOD_COLUMNS
    )


def loan_first_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each funded loan's start and first due dates. A negative gap means the schedule predates disbursal."""
    book = LoanBook.of(spark, source)
    first_due = summarize(
        book.sources["repayment_schedule"], ["loan_id"], first_due_dt="min(due_date)"
    )
    loans = book.loans.join(first_due, "loan_id", "left")
    return project(
        loans,
        "loan_id",
        "first_dt",
        "first_due_dt",
        days_to_first_due="datediff(first_due_dt, first_dt)",
    )


def period_payment_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Return the amounts due and paid on the current instalment for each loan-day."""
    amounts = columns_from_cents("tot_pmt", "cumm_tot_pmt", "cumm_schd_pmt_amt")
    progress = derive(LoanBook.of(spark, source).progress, **amounts)
    return roll.to_daily_rows(progress, "pmt_number", *amounts, "paid_in_full_flag")


def instalment_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return whether and when each instalment was paid in full or missed; null if the outcome is undetermined."""
    book = LoanBook.of(spark, source)
    join_keys = ["loan_id", "pmt_number"]
    outcomes = project(book.verdicts, *join_keys, "paid_in_full_flag", "event_dt")
    return project(book.periods, *join_keys).join(
        hint_sort_merge(outcomes), join_keys, "left"
    )


def delinquency_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date intervals in which each loan is current or delinquent."""
    return delinquency.build_delinquency_intervals(
        delinquency.find_delinquency_transitions(LoanBook.of(spark, source).verdicts)
    )


def daily_loan_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the status, days on book, days past due and first-payment-miss flag for each loan-day."""
    intervals = LoanBook.of(spark, source).stretches(status=True)
    date_cols = ["loan_closed_dt", "charge_off_date", "refi_date"]
    return roll.to_daily_rows(
        intervals, *date_cols, "status", "days_on_book", "dpd", "frst_pmt_miss_flag"
    )
