"""Month-end close reports other than principal: accrued interest, non-accrual interest and the loss allowance."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import derive, project, summarize
from tallybook.functions.money import total
from tallybook.mart import roll
from tallybook.mart.delinquency import OPEN_STATUS
from tallybook.mart.endings import INTEREST_REDUCTIONS
from tallybook.operators.stretches import DAY_COUNT
from tallybook.plans.book import LoanBook, Source
from tallybook.reports.aging import AGING_BUCKET_EXPR, lifetime_outcome_odds
from tallybook.reports.portfolio import (
    PREVIOUS_MONTH_WINDOW,
    OWNER_COLUMNS,
    reaches_month_end,
    monthly_intervals_with_owner,
)
from tallybook.sources.scratch import materialize


def interest_roll_forward(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile opening to closing accrued interest by month, legal entity and balance-sheet type.

    Null amounts are treated as 0. ``unexplained`` holds the balance changes caused by true-ups.
    """
    book = LoanBook.of(spark, source)
    movement_cols = ("int_charged", *INTEREST_REDUCTIONS)
    monthly = summarize(
        monthly_intervals_with_owner(book, book.stretches(interest=True)),
        ["month_start", *OWNER_COLUMNS],
        closing_bal=f"coalesce(sum(if({reaches_month_end(book)}, {roll.last_day_value('int_end_bal')}, NULL)), 0)",
        **{name: f"coalesce(sum({name} * {DAY_COUNT}), 0)" for name in movement_cols},
    )
    return project(
        derive(
            monthly,
            opening_bal=f"coalesce(sum(closing_bal) {PREVIOUS_MONTH_WINDOW}, 0)",
        ),
        "month_start",
        *OWNER_COLUMNS,
        "opening_bal",
        *movement_cols,
        unexplained=f"closing_bal - opening_bal - ({' - '.join(movement_cols)})",
        closing_bal="closing_bal",
    )


def nonaccrual_interest(
    spark: SparkSession, source: Source, from_dpd: int = 91
) -> DataFrame:
    """Sum interest charged at ``from_dpd`` or more days past due, by month, legal entity and balance-sheet type.

    The roll accrues interest until a loan closes. This is the income that a non-accrual policy would suspend.
    """
    book = LoanBook.of(spark, source)
    past_due = derive(
        monthly_intervals_with_owner(book, book.roll.where("status = 'PAST DUE'")),
        days=f"least({DAY_COUNT}, {roll.last_day_value('dpd')} - {from_dpd} + 1)",
    )
    return summarize(
        past_due.where("days > 0"),
        ["month_start", *OWNER_COLUMNS],
        loan_count="count(DISTINCT loan_id)",
        loan_days="sum(days)",
        int_charged="coalesce(sum(int_charged * days), 0)",
    )


def loss_allowance(spark: SparkSession, source: Source, months: int = 60) -> DataFrame:
    """Return current outstanding principal per aging bucket and the expected write-off based on roll rates.

    The estimate is conservative: it assumes the full balance is at risk and ignores recoveries.
    Loans at 1 day past due count as active, since their instalment may not be due yet. The allowance
    is null for a bucket with no history.
    """
    book = LoanBook.of(spark, source)
    positions = project(
        book.stretches(status=True),
        "loan_id",
        "from_dt",
        "to_dt",
        "status",
        "dpd",
        "prin_end_bal",
    )
    book = book.using(roll=materialize(positions, "positions"))
    bucket_totals = summarize(
        roll.snapshot_on_day(book.roll, book.report_day).where(
            f"{OPEN_STATUS} AND prin_end_bal > 0"
        ),
        [f"if(dpd = 1, 'ACTIVE', {AGING_BUCKET_EXPR}) AS aging_bucket"],
        loan_count="count(*)",
        prin_end_bal=total("prin_end_bal"),
    )
    probs = lifetime_outcome_odds(spark, book, months).where(f"months_ahead = {months}")
    with_probs = bucket_totals.join(
        project(probs, "p_written_off", aging_bucket="from_bucket"),
        "aging_bucket",
        "left",
    )
    return derive(with_probs, allowance="prin_end_bal * p_written_off")
