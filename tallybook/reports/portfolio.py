"""Portfolio balance, movement and interest income reports."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.dates import trunc_to_month
from tallybook.functions.frames import derive, over, project, summarize
from tallybook.functions.money import cast_total, total, sum_columns
from tallybook.mart import dimension, roll
from tallybook.mart.delinquency import OPEN_STATUS
from tallybook.mart.endings import net_principal
from tallybook.mart.principal import PRINCIPAL_MOVEMENTS
from tallybook.operators.stretches import (
    DAY_COUNT,
    sum_overlapping_intervals,
    explode_days,
)
from tallybook.plans.book import LoanBook, Source
from tallybook.plans.dimension import build_loan_dimension

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# The accounting books are closed separately for each owner. The window selects the same owner's previous month.
OWNER_COLUMNS = ("legal_entity", "bs_type")
PREVIOUS_MONTH_WINDOW = over(
    OWNER_COLUMNS,
    ["unix_date(month_start)"],
    "RANGE BETWEEN 31 PRECEDING AND 1 PRECEDING",
)


def monthly_intervals_with_owner(book: LoanBook, intervals: DataFrame) -> DataFrame:
    """Join each loan's `OWNER_COLUMNS` to ``intervals`` and split the intervals at month boundaries."""
    owners = dimension.with_legal_entity(book.with_bs_type(book.accounts), book.lookup)
    return roll.to_monthly_intervals(
        intervals.join(
            dimension.published(owners, "loan_id", *OWNER_COLUMNS), "loan_id"
        )
    )


def reaches_month_end(book: LoanBook) -> str:
    """Return a SQL predicate for intervals ending at month end, or the day before the run in the current month."""
    return f"to_dt IN (last_day(month_start), {book.report_day})"


def portfolio_daily_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily open and past-due loan counts, flows, closing principal, its 30-day average, and interest earned."""
    amount_columns = ("grs_disb_amt", "prin_pmt", "prin_chrg_off", "prin_end_bal")
    interval_totals = sum_overlapping_intervals(
        LoanBook.of(spark, source).roll,
        [],
        open_loans=f"int({OPEN_STATUS})",
        past_due_loans="int(status = 'PAST DUE')",
        int_charged="int_charged",
        **{column: column for column in amount_columns},
    )
    rolling_30d_window = over(
        [], ["unix_date(snapshot_dt)"], "RANGE BETWEEN 29 PRECEDING AND CURRENT ROW"
    )
    return project(
        explode_days(interval_totals, steps={}),
        "snapshot_dt",
        "open_loans",
        "past_due_loans",
        **{column: cast_total(column) for column in amount_columns},
        int_charged="int_charged",
        prin_avg_30d=f"avg(double(prin_end_bal)) {rolling_30d_window}",
    )


def monthly_roll_forward(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile opening to closing principal by month, legal entity and balance-sheet type.

    ``unexplained`` is the residual not covered by principal movements: balances zeroed at closure, and plugs.
    """
    book = LoanBook.of(spark, source)
    monthly_totals = summarize(
        monthly_intervals_with_owner(book, book.stretches()),
        ["month_start", *OWNER_COLUMNS],
        closing_bal=total(f"if({reaches_month_end(book)}, prin_end_bal, NULL)"),
        **sum_columns(*PRINCIPAL_MOVEMENTS),
    )
    return project(
        derive(monthly_totals, opening_bal=total("closing_bal", PREVIOUS_MONTH_WINDOW)),
        "month_start",
        *OWNER_COLUMNS,
        "opening_bal",
        *PRINCIPAL_MOVEMENTS,
        unexplained=cast_total(f"closing_bal - opening_bal - {net_principal()}"),
        closing_bal="closing_bal",
    )


def portfolio_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Return average daily balance, interest earned and annualized yield (percent) by month and risk segment.

    Includes only days with a positive opening principal and a non-null interest charge.
    """
    book = LoanBook.of(spark, source)
    active = (
        book.stretches(interest=True)
        .where("loan_active_flag = 1")
        .join(book.risk_segments, "loan_id")
    )
    monthly_totals = summarize(
        derive(
            roll.to_monthly_intervals(active),
            days=f"if(prin_beg_bal > 0 AND int_charged IS NOT NULL, {DAY_COUNT}, NULL)",
        ),
        ["month_start", "app_risk_segment"],
        loan_days="sum(days)",
        int_charged="sum(int_charged * days)",
        balance_days="double(sum(prin_beg_bal * days))",
    ).where("loan_days > 0")
    return derive(
        monthly_totals,
        avg_daily_balance="balance_days / day(last_day(month_start))",
        annual_yield="36500 * int_charged / balance_days",
    ).drop("balance_days")


def rate_concession_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize, per loan, the days accrued below the contractual rate and the resulting forgone interest."""
    intervals = LoanBook.of(spark, source).stretches(interest=True)
    return summarize(
        intervals.where(
            "loan_ammort_flag = 1 AND prin_beg_bal > 0 AND curr_int_rate < int_rate_orig"
        ),
        ["loan_id"],
        first_dt="min(from_dt)",
        last_dt="max(to_dt)",
        concession_days=f"sum({DAY_COUNT})",
        lowest_rate="min(curr_int_rate)",
        interest_forgone=f"sum(prin_beg_bal * (int_rate_orig - curr_int_rate) / 100 / day_basis * {DAY_COUNT})",
    )


def origination_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Cube loan and customer counts, amount and amount-weighted rate by year, subtype, balance-sheet type and bank.

    Includes every subtotal; ``total_level`` is a bitmask (8, 4, 2, 1) of the rolled-up dimensions. Rows are
    exploded into the 16 grouping sets only after repartitioning by customer, so distinct customers can be
    counted within each partition.
    """
    dims = ["start_year", "loan_type_sub", "bs_type", "originating_bank"]
    loans = derive(
        build_loan_dimension(spark, source),
        start_year="year(loan_start_dt)",
        weight="if(orig_loan_amt > 0 AND int_rate_orig IS NOT NULL, double(orig_loan_amt), NULL)",
    )
    customer_totals = summarize(
        loans,
        ["customer_id", *dims],
        loans="count(*)",
        amount="sum(orig_loan_amt)",
        rated="sum(int_rate_orig * weight)",
        weight="sum(weight)",
    )
    exploded = project(
        customer_totals.repartition("customer_id"),
        "*",
        total_level="explode(sequence(0, 15))",
    )
    return summarize(
        derive(
            exploded,
            **{
                dim: f"if(total_level & {bit} = 0, {dim}, NULL)"
                for dim, bit in zip(dims, (8, 4, 2, 1))
            },
        ),
        ["total_level", *dims],
        loan_count="sum(loans)",
        customer_count="count(DISTINCT customer_id)",
        orig_loan_amt=total("amount"),
        avg_rate="sum(rated) / sum(weight)",
    )


def partner_purchase_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchase-date principal and the partner bank's retained share, by purchase month and bank."""
    book = LoanBook.of(spark, source)
    purchases = dimension.published(
        book.accounts,
        "loan_id",
        "purchase_date",
        "bank_partner_name",
        "retention_percentage",
    )
    return summarize(
        roll.snapshot_on_day(
            book.stretches().join(purchases, "loan_id"), "purchase_date"
        ),
        [f"{trunc_to_month('purchase_date')} AS month_start", "bank_partner_name"],
        loan_count="count(*)",
        prin_end_bal=total("prin_end_bal"),
        retained_bal="sum(prin_end_bal * coalesce(retention_percentage, 0) / 100)",
    )


def approx_balance_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approximate p50, p90 and p99 of open loans' daily principal by month and status."""
    open_intervals = (
        LoanBook.of(spark, source).stretches(status=True).where(OPEN_STATUS)
    )
    balances = project(
        open_intervals, "from_dt", "to_dt", "status", balance="double(prin_end_bal)"
    )
    monthly_quantiles = summarize(
        explode_days(roll.to_monthly_intervals(balances), steps={}),
        ["month_start", "status"],
        loan_days="count(*)",
        quantiles=f"percentile_approx(balance, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    quantile_columns = {
        name: cast_total(f"quantiles[{index}]")
        for index, name in enumerate(("p50", "p90", "p99"))
    }
    return project(
        monthly_quantiles, "month_start", "status", "loan_days", **quantile_columns
    )
