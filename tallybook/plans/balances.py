"""Queries for each stage of the principal and interest roll-forward."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import derive, project, union_by_name
from tallybook.functions.money import columns_from_cents
from tallybook.mart import endings, roll, spine
from tallybook.mart.interest import (
    ACTUAL_YEAR_START,
    INTEREST_COLUMNS,
    RATE_COLUMNS,
    rate_states,
    with_rates,
)
from tallybook.mart.principal import PRINCIPAL_COLUMNS
from tallybook.mart.timeline import DAILY_AMOUNTS
from tallybook.operators.stretches import build_from_breakpoints
from tallybook.plans.book import LoanBook, Source


def loan_day_spine(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per funded loan and day from its first disbursal onward, with accrual and active flags."""
    book = LoanBook.of(spark, source)
    return spine.build_daily_spine(book.loans, book.calendar, book.tasks)


def daily_running_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the booked, unreversed transaction amounts and their running totals for each loan-day."""
    amounts = columns_from_cents(
        *DAILY_AMOUNTS, *(f"cumm_{amount}" for amount in endings.ROLLED_AMOUNTS)
    )
    return roll.to_daily_rows(
        derive(LoanBook.of(spark, source).booked(), **amounts), *amounts
    )


def loan_lifetime_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return booked totals and the resulting outstanding principal as of each loan's last day in the roll-forward."""
    return project(
        LoanBook.of(spark, source).lives(),
        "loan_id",
        "first_dt",
        "loan_closed_dt",
        *(f"total_{amount}" for amount in endings.ROLLED_AMOUNTS),
        booked_balance="total_net_principal",
    )


def end_of_life_plugs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the plug amounts that clear a loan at charge-off, refinance or payoff, alongside the booked amounts."""
    return endings.compute_plugs(LoanBook.of(spark, source).lives())


def principal_roll(spark: SparkSession, source: Source) -> DataFrame:
    """Roll principal forward from opening to closing balance for each loan-day, with plugs applied."""
    return roll.to_daily_rows(
        LoanBook.of(spark, source).stretches(), *PRINCIPAL_COLUMNS
    )


def daily_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the annual and daily interest rates in effect on each loan-day."""
    book = LoanBook.of(spark, source)
    breakpoints = union_by_name(
        spine.build_loan_breakpoints(book.loans, book.calendar, [ACTUAL_YEAR_START]),
        rate_states(book.rate_history),
    )
    intervals = build_from_breakpoints(
        derive(breakpoints, precedence="0").repartition(book.tasks, "loan_id"),
        "loan_id",
        book.calendar.last_day,
        carried=["first_dt", "int_rate_orig", "history_rate"],
    )
    roll_intervals = intervals.where(endings.is_day_in_roll("from_dt", book.calendar))
    return roll.to_daily_rows(with_rates(roll_intervals, book.calendar), *RATE_COLUMNS)


def interest_accrual(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily and cumulative interest charged for each loan-day."""
    return roll.to_daily_rows(
        LoanBook.of(spark, source).stretches(interest=True),
        "int_charged",
        "cumm_int_charged",
    )


def interest_true_up(spark: SparkSession, source: Source) -> DataFrame:
    """Return each loan's daily and cumulative interest paid, refinanced and charged off, after end-of-life true-up."""
    amounts = ["int_pmt", "int_refi", "int_chrg_off"]
    intervals = LoanBook.of(spark, source).stretches(interest=True)
    return roll.to_daily_rows(
        intervals, *amounts, *(f"cumm_{amount}" for amount in amounts)
    )


def interest_roll(spark: SparkSession, source: Source) -> DataFrame:
    """Roll accrued interest forward from opening to closing balance for each loan-day."""
    return roll.to_daily_rows(
        LoanBook.of(spark, source).stretches(interest=True), *INTEREST_COLUMNS
    )


def balance_roll_stretches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full roll-forward as one row per loan and interval between events, about 4% of the daily row count.

    Each row holds the values on ``from_dt``. Through ``to_dt``, running day counters increase by 1 per day
    and interest balances by ``int_charged``; all other columns are constant.
    """
    return roll.compact(LoanBook.of(spark, source).roll)


def month_end_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return month-end snapshots of the roll-forward without generating the days in between."""
    month_ends = roll.month_end_snapshots(balance_roll_stretches(spark, source))
    return project(month_ends, "loan_id", "snapshot_dt", *roll.ROLL_VALUES)
