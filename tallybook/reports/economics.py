"""Contractual amortization and realized yield per loan.

Both are recurrences that window functions cannot express, so each folds over one array per loan inside
the JVM. The array has one entry per date, so its length is bounded by the calendar.
"""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import derive, project, summarize
from tallybook.functions.money import cast_amount, from_cents
from tallybook.mart import endings
from tallybook.mart.ledger import PAYMENT_AMOUNTS
from tallybook.plans.book import LoanBook, Source

MAX_NEWTON_STEPS = 60
NEWTON_TOLERANCE = "1e-14"

# Appending to an array copies it, so schedule lines are built in chunks of this size and flattened at the end.
LINES_PER_CHUNK = 16


def loan_realized_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each closed loan's internal rate of return (IRR) from actual cash flows, as an annual percentage."""
    book = LoanBook.of(spark, source)
    payment_cents = f"({' + '.join(PAYMENT_AMOUNTS)})"
    is_receipt = f"counted AND loan_transaction_date > first_dt AND {payment_cents} > 0"
    receipt = f"struct(datediff(loan_transaction_date, first_dt) AS days, {payment_cents} / 100 AS amount)"
    loan_summaries = book.lives(
        received=from_cents(f"sum(if({is_receipt}, {payment_cents}, 0))"),
        receipts=f"sort_array(collect_list(if({is_receipt}, {receipt}, NULL)))",
    )
    closed_loans = loan_summaries.where(
        f"{endings.final_status(book.report_day)} IS NOT NULL"
    )
    return project(
        closed_loans.where("total_grs_disb_amt > 0 AND received > 0"),
        "loan_id",
        outlay="total_grs_disb_amt",
        received="received",
        annual_yield=f"36500 * {daily_irr_expr('receipts', 'double(total_grs_disb_amt)')}",
    )


def daily_irr_expr(receipts: str, outlay: str) -> str:
    """Build SQL for the daily IRR on ``outlay``, given ``receipts``, an array of positive ``days`` and ``amount``.

    With x = ln(1 + rate), the log of the present value is convex and decreasing in x, so Newton's method
    converges from any point below the root. The initial guess is the largest x at which a single receipt's
    present value equals the outlay. From there on no term exceeds the outlay, which prevents overflow.
    """
    pv_expr = "flow.amount * exp(-flow.days * guess.x)"
    newton_step = f"""aggregate(
        {receipts},
        struct(0D AS worth, 0D AS weighted),
        (sums, flow) -> struct(sums.worth + {pv_expr} AS worth, sums.weighted + flow.days * {pv_expr} AS weighted),
        sums -> ln(sums.worth / guess.outlay) * sums.worth / sums.weighted
    )"""
    initial_guess = f"array_max(transform({receipts}, flow -> ln(flow.amount / {outlay}) / flow.days))"
    return f"""aggregate(
        sequence(1, {MAX_NEWTON_STEPS}),
        struct({initial_guess} AS x, double('-inf') AS previous, {outlay} AS outlay),
        (guess, step) -> if(
            guess.x - guess.previous < {NEWTON_TOLERANCE},
            guess,
            struct(guess.x + {newton_step} AS x, guess.x AS previous, guess.outlay AS outlay)
        ),
        guess -> expm1(guess.x)
    )"""


def contractual_amortization(spark: SparkSession, source: Source) -> DataFrame:
    """Split each instalment into interest and principal, with the remaining balance if paid as scheduled.

    Interest uses the Actual/365 day count and is rounded to cents. Interest that an instalment does not
    cover is dropped, not capitalized.
    """
    book = LoanBook.of(spark, source)
    contracts = project(
        book.sources["loan_account"].where(
            "loan_amount > 0 AND contractual_interest_rate >= 0 AND accrual_start_date IS NOT NULL"
        ),
        "loan_id",
        "loan_amount",
        "accrual_start_date",
        rate="CAST(contractual_interest_rate AS DECIMAL(11,4))",
    )
    instalments = book.instalments.repartition(book.tasks, "loan_id")
    schedules = summarize(
        instalments,
        ["loan_id"],
        dues="sort_array(collect_list(struct(end_dt, schd_pmt_amt)))",
    )
    loans = derive(
        contracts.join(schedules, "loan_id"),
        ahead="filter(dues, due -> due.end_dt > accrual_start_date)",
    )
    lines = amortization_lines("ahead", "loan_amount", "rate", "accrual_start_date")
    amortized = project(
        loans,
        "loan_id",
        f"posexplode({lines}) AS (step, line)",
        skipped="size(dues) - size(ahead)",
    )
    return project(
        amortized.where("step > 0"),
        "loan_id",
        "skipped + step AS pmt_number",
        "line.end_dt",
        "line.opening_bal",
        "line.int_due",
        prin_due=cast_amount("line.opening_bal - line.closing_bal"),
        closing_bal="line.closing_bal",
    )


def amortization_lines(dues: str, lent: str, rate: str, start: str) -> str:
    """Build a SQL array with a funding line and one line per entry in ``dues``. ``rate`` is an exact percentage."""

    def build_line(day: str, opening: str, interest: str, closing: str) -> str:
        return f"struct({day} AS end_dt, {opening} AS opening_bal, {interest} AS int_due, {closing} AS closing_bal)"

    # The percent and cent factors cancel, leaving an exact integer division; adding half the divisor rounds half up.
    days = "CAST(datediff(due.end_dt, last.end_dt) AS DECIMAL(7,0))"
    accrued = cast_amount(
        f"((last.closing_bal * {rate} * {days} + 182.5) DIV 365) * 0.01"
    )
    balance = cast_amount(
        "greatest(last.closing_bal - greatest(coalesce(due.schd_pmt_amt, 0) - interest, 0), 0)"
    )
    next_line = f"transform(array({accrued}), interest -> {build_line('due.end_dt', 'last.closing_bal', 'interest', balance)})"
    next_chunk = f"""aggregate(
        slice({dues}, place, {LINES_PER_CHUNK}),
        slice(element_at(runs, -1), -1, 1),
        (lines, due) -> concat(lines, transform(array(element_at(lines, -1)), last -> {next_line}[0])),
        lines -> slice(lines, 2, {LINES_PER_CHUNK})
    )"""
    return f"""flatten(aggregate(
        sequence(1, greatest(size({dues}), 1), {LINES_PER_CHUNK}),
        array(array({build_line(start, cast_amount("0"), cast_amount("0"), lent)})),
        (runs, place) -> concat(runs, array({next_chunk}))
    ))"""
