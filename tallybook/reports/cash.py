"""Reports on cash due, collected and reversed."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.dates import date_literal, trunc_to_month, utc_date
from tallybook.functions.frames import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    derive,
    over,
    project,
    hint_sort_merge,
    summarize,
)
from tallybook.functions.money import cast_total, from_cents, round_to_cents, total
from tallybook.mart import dimension, endings, roll
from tallybook.mart.delinquency import TOLERATED_SHORTFALL_CENTS, effective_instalments
from tallybook.mart.interest import with_rates
from tallybook.plans.book import LoanBook, Source


def billed_periods(book: LoanBook) -> DataFrame:
    """Return the evaluated periods with a positive scheduled payment that fell due while the loan was open."""
    periods = book.open_verdicts.where("schd_pmt_amt > 0")
    return (
        hint_sort_merge(periods)
        .join(book.lives(), "loan_id")
        .where(endings.is_open("end_dt", book.calendar))
    )


def collections_vs_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Compare amounts due and collected by month and payment frequency. Overpayments do not offset shortfalls."""
    book = LoanBook.of(spark, source)
    return summarize(
        billed_periods(book).join(
            project(book.accounts, "loan_id", "payment_frequency"), "loan_id"
        ),
        [f"{trunc_to_month('end_dt')} AS month_start", "payment_frequency"],
        instalments="count(*)",
        paid_instalments="count_if(paid_in_full_flag = 1)",
        due_amt=total("schd_pmt_amt"),
        collected_amt=total("paid_amt"),
        shortfall_amt=total("greatest(schd_pmt_amt - paid_amt, 0)"),
    )


def scheduled_cash_runoff(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate open loans' future instalments by balance-sheet type and month, with the total due in later months."""
    book = LoanBook.of(spark, source)
    loan_months = summarize(
        book.instalments.where(f"end_dt > {book.report_day}"),
        ["loan_id", f"{trunc_to_month('end_dt')} AS month_start"],
        instalments="count(*)",
        due_amt="sum(schd_pmt_amt)",
    )
    open_loans = book.lives().where(endings.is_open(book.report_day, book.calendar))
    bs_types = project(book.with_bs_type(book.accounts), "loan_id", "bs_type").join(
        open_loans, "loan_id", "left_semi"
    )
    monthly = summarize(
        hint_sort_merge(loan_months).join(bs_types, "loan_id"),
        ["bs_type", "month_start"],
        loan_count="count(*)",
        instalments="sum(instalments)",
        due_amt=total("due_amt"),
    )
    return derive(
        monthly,
        remaining_amt=total(
            "due_amt", over(["bs_type"], ["month_start DESC"], PRECEDING_ROWS_FRAME)
        ),
    )


def payment_reversal_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the payment reversal rate and reversal lag in days, by month and originating bank."""
    book = LoanBook.of(spark, source)
    payments = project(
        book.sources["payment_transaction"].where("transaction_date IS NOT NULL"),
        "payment_id",
        "loan_id",
        month_start=trunc_to_month("transaction_date"),
        lag=f"if(reversed, datediff({utc_date('modified_ts')}, transaction_date), NULL)",
        amount="if(reversed, coalesce(principal, 0) + coalesce(interest, 0), NULL)",
    ).distinct()
    # Pre-aggregate by lag to limit join skew from hot loan IDs; the median uses the counts as frequencies.
    lag_counts = summarize(
        payments,
        ["loan_id", "month_start", "lag"],
        payments="count(*)",
        amount="sum(amount)",
    )
    banks = project(
        dimension.with_bank(book.sources["loan_account"], book.lookup),
        "loan_id",
        "originating_bank",
    )
    reversed_count_expr = "sum(if(lag IS NULL, 0, payments))"
    return summarize(
        lag_counts.join(banks, "loan_id", "left"),
        ["month_start", "originating_bank"],
        payment_count="sum(payments)",
        reversed_count=reversed_count_expr,
        reversal_rate=f"{reversed_count_expr} / sum(payments)",
        reversed_amt=total("amount"),
        median_lag="percentile(lag, 0.5, payments)",
        max_lag="max(lag)",
    )


def payoff_quotes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each open loan's payoff amount on the run date and its per diem interest, rounded to cents.

    The payoff is principal plus accrued interest, minus waived interest, plus the run date's ``per_diem`` at
    that day's rate. Redelivered rows are deduplicated. For an overpaid loan, the quote is 0 and the surplus
    is reported as ``credit_amt``. If the rate is unknown, the interest and the quote are null.
    """
    book = (
        LoanBook.of(spark, source)
        .counted_once()
        .staging("loans", "bookings", "rate_history")
    )
    return _compute_payoff_quotes(book, book.stretches(interest=True)).select(
        *(
            "loan_id",
            "curr_int_rate",
            "principal",
            "accrued_interest",
            "waived_interest",
        ),
        *("per_diem", "payoff_amt", "credit_amt"),
    )


def _compute_payoff_quotes(
    book: LoanBook, intervals: DataFrame, *carried: str
) -> DataFrame:
    """Return the payoff quote, ``first_dt`` and ``paid_amt`` of each loan open on the last day of ``intervals``."""
    run_date = date_literal(book.run_date)
    positions = project(
        roll.snapshot_on_day(intervals, book.report_day).where(
            f"{endings.final_status('snapshot_dt')} IS NULL"
        ),
        "loan_id",
        *carried,
        principal="prin_end_bal",
        accrued_interest=round_to_cents("int_end_bal"),
        from_dt=run_date,
    )
    current_rates = book.rate_history.where(f"{run_date} BETWEEN start_dt AND end_dt")
    enriched = positions.join(
        book.lives(waived="sum(if(counted, int_waived, 0))"), "loan_id"
    ).join(
        project(current_rates, "loan_id", history_rate="curr_int_rate"),
        "loan_id",
        "left",
    )
    quotes = derive(
        with_rates(enriched, book.sources.calendar),
        waived_interest=from_cents("waived"),
        per_diem=round_to_cents(
            f"greatest(principal, 0) * curr_daily_int_rate * int({run_date} > loan_start_dt)"
        ),
        paid_amt=cast_total("total_prin_pmt + total_int_pmt"),
    )
    owed = "(principal + accrued_interest - waived_interest + per_diem)"
    return derive(
        quotes,
        payoff_amt=cast_total(f"if({owed} < 0, 0, {owed})"),
        credit_amt=cast_total(f"if({owed} > 0, 0, -{owed})"),
    )


def cumulative_arrears(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each open loan's arrears with FIFO payment allocation, alongside the roll's days past due.

    The roll evaluates each period independently, so it ignores prepayments and earlier shortfalls. This report
    uses the instalments since funding that were effective on their due date and deduplicates redelivered payments.
    The oldest unpaid due date is day 1 of ``arrears_dpd``. Arrears are capped at the loan's payoff quote.
    """
    book = (
        LoanBook.of(spark, source)
        .counted_once()
        .staging("loans", "bookings", "rate_history")
    )
    instalments = effective_instalments(book.sources["repayment_schedule"])
    due_instalments = instalments.where(
        f"end_dt <= {book.report_day} AND schd_pmt_amt > 0"
    )
    cumulative_due = derive(
        _compute_payoff_quotes(book, book.roll, "dpd").join(
            hint_sort_merge(due_instalments), "loan_id", "left"
        ),
        due_so_far=total(
            "if(end_dt >= first_dt, schd_pmt_amt, NULL)",
            over(["loan_id"], ["end_dt"], CUMULATIVE_FRAME),
        ),
    )
    is_unpaid = f"end_dt >= first_dt AND least(due_so_far - paid_amt, payoff_amt) * 100 > {TOLERATED_SHORTFALL_CENTS}"
    loan_totals = summarize(
        cumulative_due,
        ["loan_id", "paid_amt", "payoff_amt", "dpd"],
        due_amt="max(due_so_far)",
        oldest_unpaid_dt=f"min(if({is_unpaid}, end_dt, NULL))",
    )
    return project(
        loan_totals,
        "loan_id",
        "due_amt",
        "paid_amt",
        "oldest_unpaid_dt",
        arrears_amt=cast_total("least(greatest(due_amt - paid_amt, 0), payoff_amt)"),
        arrears_dpd=f"coalesce(datediff({book.report_day}, oldest_unpaid_dt) + 1, 0)",
        roll_dpd="dpd",
    )
