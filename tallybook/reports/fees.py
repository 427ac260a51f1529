"""Income recognition for fees withheld at disbursal."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.dates import trunc_to_month, calendar_months_between
from tallybook.functions.frames import derive, over, project, summarize
from tallybook.functions.money import total
from tallybook.mart import dimension
from tallybook.mart.endings import FINAL_STATUSES, is_day_in_roll
from tallybook.mart.ledger import filter_cleared_disbursals
from tallybook.operators.skew import prepare_for_skew_join
from tallybook.operators.stretches import split_by_month
from tallybook.plans.book import LoanBook, Source


def deferred_fee_income(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate fees added, earned and released by legal entity and month, with the remaining deferred balance.

    A fee is earned daily on a straight-line basis from the day after disbursal through original maturity, or at
    once if that period is empty. When the loan closes, that day's portion is earned and the rest is released.
    """
    book = LoanBook.of(spark, source)

    def earned_through(day: str) -> str:
        return f"double(fee) * if({day} < paid_dt, 0, if(term > 0, datediff({day}, paid_dt) / term, 1))"

    unearned = f"double(fee) - {earned_through('to_dt')}"
    agg_exprs = {
        "fees_added": total("if(from_dt = paid_dt, fee, 0)"),
        "fees_earned": f"sum({earned_through('to_dt')} - {earned_through('from_dt - 1')})",
        "fees_released": f"sum(if(to_dt = released_dt, {unearned}, 0))",
        "deferred_bal": f"sum(if(to_dt = released_dt, 0, {unearned}))",
    }
    deferrals = derive(
        _build_fee_terms(book),
        from_dt="paid_dt",
        to_dt=f"least(paid_dt + term, released_dt, {book.report_day})",
    )
    monthly = summarize(
        split_by_month(deferrals, {}), ["legal_entity", "month_start"], **agg_exprs
    )

    # Fill gaps: each month also generates zero-valued rows for the missing months that follow it.
    next_month_expr = (
        f"lead(month_start, 1, add_months({trunc_to_month(book.report_day)}, 1))"
    )
    month_ranges = derive(
        monthly,
        next_month=f"{next_month_expr} {over(['legal_entity'], ['month_start'])}",
    )
    filled = derive(
        month_ranges,
        later=f"explode(sequence(0, {calendar_months_between('month_start', 'next_month')} - 1))",
    )
    zero_fill_exprs = {name: f"if(later = 0, {name}, 0)" for name in agg_exprs}
    return project(
        filled,
        "legal_entity",
        month_start="add_months(month_start, later)",
        **zero_fill_exprs,
    )


def _build_fee_terms(book: LoanBook) -> DataFrame:
    """Return each ``fee`` for loans in the roll, with its ``term`` in days and its release date, if any."""
    disbursals = filter_cleared_disbursals(book.sources["disbursal_transaction"]).where(
        "disbursed_amt > financed_amt"
    )
    fees = project(
        disbursals,
        "disbursal_id",
        "loan_id",
        paid_dt="disbursal_date",
        fee="disbursed_amt - financed_amt",
    )
    accounts = dimension.with_maturity(
        book.accounts, book.sources["amortization_schedule"]
    )
    terms = project(
        dimension.with_legal_entity(accounts, book.lookup),
        "loan_id",
        "loan_maturity_date_orig",
        legal_entity=dimension.DIMENSION_COLUMNS["legal_entity"],
    )
    loans = derive(
        book.lives(), ended_dt=f"least({', '.join(FINAL_STATUSES.values())})"
    ).join(terms, "loan_id")
    return project(
        fees.distinct()
        .join(prepare_for_skew_join(loans), "loan_id")
        .where(is_day_in_roll("paid_dt", book.calendar)),
        "legal_entity",
        "paid_dt",
        "fee",
        term="greatest(datediff(loan_maturity_date_orig, paid_dt), 0)",
        released_dt=book.calendar.on_or_after(
            "if(ended_dt < paid_dt, paid_dt, ended_dt)"
        ),
    )
