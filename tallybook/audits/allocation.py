"""Replay each loan's payments to audit the servicing system's allocation between interest and principal."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import project, summarize
from tallybook.functions.money import from_cents
from tallybook.mart.interest import rate_states, with_rates
from tallybook.operators.stretches import DAY_COUNT
from tallybook.plans.book import LoanBook, Source

# Inputs for one interval, in cents. Transactions occur only in single-day intervals; elsewhere principal is constant.
_DAILY_STEP_SQL = f"""struct(
    from_dt,
    coalesce(curr_daily_int_rate, 0) * loan_ammort_flag * {DAY_COUNT} AS rate,
    grs_disb_amt - prin_bal_adj - prin_chrg_off AS lent,
    int_reschd_adj + int_chrg_off AS forgiven,
    int_pmt + int_refi AS booked,
    int_pmt + int_refi + prin_pmt + prin_refi AS cash
)"""
_INTEREST_DUE_SQL = "greatest(greatest(loan.interest + greatest(loan.principal, 0) * step.rate, 0) - step.forgiven, 0)"
_INTEREST_ALLOCATION_SQL = "if(step.cash > 0, least(due, step.cash), step.booked)"
_ENDING_PRINCIPAL_SQL = (
    f"loan.principal + step.lent - step.cash + {_INTEREST_ALLOCATION_SQL}"
)
_AUDIT_LINES_TYPE = "array<struct<from_dt date, cash bigint, booked bigint, expected double, principal double>>"
_REPLAY_SQL = f"""reduce(
    steps,
    struct(0D AS principal, 0D AS interest, CAST(array() AS {_AUDIT_LINES_TYPE}) AS lines),
    (loan, step) -> transform(array({_INTEREST_DUE_SQL}), due -> struct(
        {_ENDING_PRINCIPAL_SQL} AS principal,
        greatest(due - {_INTEREST_ALLOCATION_SQL}, 0) AS interest,
        if(step.cash <= 0, loan.lines, array_append(loan.lines, struct(
            step.from_dt, step.cash, step.booked, {_INTEREST_ALLOCATION_SQL} AS expected, {_ENDING_PRINCIPAL_SQL} AS principal
        ))) AS lines
    ))[0],
    loan -> loan.lines
)"""


def payment_allocation_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare booked interest on each payment date with an interest-first allocation at the reconstructed rates.

    Each allocation affects the next day's accrual, so each loan is reduced in date order, by interval instead of
    by day. A loan's intervals are bounded in number by the calendar and already co-located. Plugs and closing
    dates are ignored.
    """
    book = LoanBook.of(spark, source)
    book = book if "ledger" in book.given else book.staging("bookings")
    intervals = with_rates(book.booked(rate_states(book.rate_history)), book.calendar)
    replay_intervals = intervals.where("from_dt <= greatest(max_pmt_date, refi_date)")
    loans = summarize(
        replay_intervals,
        ["loan_id"],
        steps=f"sort_array(collect_list({_DAILY_STEP_SQL}))",
    )
    return project(
        project(loans, "loan_id", f"inline({_REPLAY_SQL})"),
        "loan_id",
        snapshot_dt="from_dt",
        cash_amt=from_cents("cash"),
        int_booked=from_cents("booked"),
        int_expected="expected / 100",
        int_diff="(booked - expected) / 100",
        prin_after="principal / 100",
    )
