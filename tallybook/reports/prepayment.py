"""Prepayment speed report."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.dates import trunc_to_month
from tallybook.functions.frames import derive, over, union_by_name, summarize
from tallybook.functions.money import total
from tallybook.mart import endings, roll
from tallybook.plans.book import LoanBook, Source
from tallybook.reports.economics import contractual_amortization


def prepayment_speeds(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly (SMM) and annualized (CPR) prepayment rates by month and risk segment.

    A loan is included if it has a contractual schedule and starts the month open with a positive balance. Any
    principal paid or refinanced above that month's scheduled amount counts as prepaid, which includes catch-up
    payments and excludes charge-offs. The rates are null when the entire opening balance was scheduled.
    """
    book = LoanBook.of(spark, source)
    intervals = book.stretches().selectExpr(
        *("loan_id", "from_dt", "to_dt", "prin_end_bal"),
        "coalesce(prin_pmt, 0) + coalesce(prin_refi, 0) AS repaid",
        f"{endings.final_status('from_dt')} IS NULL AS is_open",
    )
    schedule = derive(
        contractual_amortization(spark, book), month_start=trunc_to_month("end_dt")
    )
    is_month_end = "to_dt = last_day(month_start)"
    loan_months = summarize(
        union_by_name(roll.to_monthly_intervals(intervals), schedule).repartition(
            book.tasks, "loan_id"
        ),
        ["loan_id", "month_start"],
        is_complete=f"max({is_month_end})",
        open_balance=f"max(if({is_month_end} AND is_open, prin_end_bal, NULL))",
        repaid=total("repaid"),
        due="sum(prin_due)",
    )
    previous_month_window = over(
        ["loan_id"],
        ["unix_date(month_start)"],
        "RANGE BETWEEN 31 PRECEDING AND 1 PRECEDING",
    )
    eligible_loan_months = derive(
        loan_months,
        opening=f"max(open_balance) {previous_month_window}",
        due_months=f"count(due) {over(['loan_id'])}",
    ).where("is_complete AND opening > 0 AND due_months > 0")
    scheduled_principal = "least(coalesce(due, 0), opening)"
    segment_totals = summarize(
        eligible_loan_months.join(book.risk_segments, "loan_id"),
        ["last_day(month_start) AS month_end", "app_risk_segment"],
        loan_count="count(*)",
        opening_bal=total("opening"),
        scheduled_prin=total(scheduled_principal),
        prepaid_prin=total(
            f"greatest(least(repaid, opening) - {scheduled_principal}, 0)"
        ),
    )
    monthly_rate = (
        "try_divide(double(prepaid_prin), double(opening_bal - scheduled_prin))"
    )
    return derive(
        segment_totals,
        monthly_rate=monthly_rate,
        annual_rate=f"1 - pow(1 - {monthly_rate}, 12)",
    )
