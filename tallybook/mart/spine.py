"""The loan population and date spine for the daily balance roll."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallybook.functions.frames import derive, project, summarize
from tallybook.mart.ledger import filter_cleared_disbursals
from tallybook.operators.stretches import explode_days
from tallybook.sources.calendar import Calendar

LOAN_TERMS = ("first_dt", "loan_start_dt", "loan_closed_dt", "int_rate_orig")


def funded_loans(
    accounts: DataFrame, disbursals: DataFrame, snapshot: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return one row of `LOAN_TERMS` for each account funded before the run date."""
    funding_dates = summarize(
        filter_cleared_disbursals(disbursals),
        ["loan_id"],
        funded_dt="min(disbursal_date)",
    )
    close_dates = project(snapshot, "loan_id", "closed_date")
    funded = accounts.join(
        funding_dates.where(f"funded_dt <= {calendar.last_day}"), "loan_id"
    )
    return project(
        funded.join(close_dates, "loan_id", "left"),
        "loan_id",
        first_dt=calendar.on_or_after("funded_dt"),
        loan_start_dt="accrual_start_date",
        loan_closed_dt="closed_date",
        int_rate_orig="contractual_interest_rate",
    )


def lifetime_flags(date_expr: str) -> dict[str, str]:
    """Return SQL flags for whether a loan accrues (after its start) and is active (through its close) on a date."""
    return {
        "loan_ammort_flag": f"int({date_expr} > loan_start_dt)",
        "loan_active_flag": f"int(({date_expr} > loan_closed_dt) IS NOT TRUE)",
    }


def build_loan_breakpoints(
    loans: DataFrame, calendar: Calendar, extra_dates: Sequence[str] = ()
) -> DataFrame:
    """Return breakpoints for each loan's first day and any later calendar breaks and ``extra_dates``."""
    breakpoints = loans.selectExpr(
        "*",
        f"explode(array({', '.join(['first_dt', *calendar.breaks, *extra_dates])})) AS from_dt",
    )
    return breakpoints.where("from_dt >= first_dt")


def build_daily_spine(
    loans: DataFrame, calendar: Calendar, num_partitions: int
) -> DataFrame:
    """Return one row per loan and date in ``calendar`` from the loan's first day onward, with the lifetime flags."""
    intervals = derive(
        loans.repartition(num_partitions, "loan_id"),
        from_dt="first_dt",
        to_dt=calendar.last_day,
    )
    daily_rows = explode_days(intervals, steps={}).where(
        calendar.contains("snapshot_dt")
    )
    return project(
        daily_rows,
        "loan_id",
        "snapshot_dt",
        "loan_start_dt",
        "loan_closed_dt",
        **lifetime_flags("snapshot_dt"),
    )
