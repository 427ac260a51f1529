"""Customer reports across loans: exposure, activity, refinances and referrals."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.dates import month_index, trunc_to_month
from tallybook.functions.frames import (
    PRECEDING_ROWS_FRAME,
    derive,
    over,
    project,
    hint_sort_merge,
    union_by_name,
    summarize,
)
from tallybook.functions.money import cast_total
from tallybook.mart import dimension, ledger
from tallybook.operators.graphs import connected_components, find_roots
from tallybook.operators.skew import with_group_totals
from tallybook.operators.stretches import sum_overlapping_intervals
from tallybook.plans.book import LoanBook, Source
from tallybook.sources.scratch import materialize

# Log2 of the number of HyperLogLog registers, giving a standard error of about 0.6%.
SKETCH_BITS = 15


def customer_peak_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each customer's peak and current principal across all loans. Negative balances are treated as 0."""
    book = LoanBook.of(spark, source)
    borrowers = dimension.published(
        book.with_customer(book.accounts), "loan_id", "customer_id"
    )
    exposure_intervals = sum_overlapping_intervals(
        book.stretches().join(borrowers.where("customer_id IS NOT NULL"), "loan_id"),
        ["customer_id"],
        loans="1",
        owing_loans="int(prin_end_bal > 0)",
        exposure="greatest(prin_end_bal, 0)",
    )
    return summarize(
        exposure_intervals,
        ["customer_id"],
        loan_count="max(loans)",
        peak_exposure=cast_total("max(exposure)"),
        peak_dt="min(struct(-exposure, from_dt)).from_dt",
        max_concurrent_loans="max(owing_loans)",
        current_exposure=cast_total("max_by(exposure, from_dt)"),
    )


def approx_paying_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct paying customers per month, over the trailing twelve months and to date, within about 2%.

    Builds one HyperLogLog sketch per month from the payments and merges the sketches for the longer windows.
    """
    book = LoanBook.of(spark, source)
    payments = book.sources["payment_transaction"].where(
        "reversed IS NOT TRUE AND transaction_date IS NOT NULL"
    )
    loan_months = project(
        payments, "loan_id", month_start=trunc_to_month("transaction_date")
    ).distinct()
    borrowers = book.with_customer(book.sources["loan_account"]).where(
        "customer_id IS NOT NULL"
    )
    monthly_sketches = summarize(
        hint_sort_merge(loan_months).join(
            project(borrowers, "loan_id", customer="xxhash64(customer_id)"), "loan_id"
        ),
        ["month_start"],
        sketch=f"hll_sketch_agg(customer, {SKETCH_BITS})",
    )

    def estimate_rolling_distinct(lookback: str) -> str:
        window = over(
            [],
            [month_index("month_start")],
            f"RANGE BETWEEN {lookback} PRECEDING AND CURRENT ROW",
        )
        return f"hll_sketch_estimate(hll_union_agg(sketch) {window})"

    return project(
        monthly_sketches,
        "month_start",
        customers_month="hll_sketch_estimate(sketch)",
        customers_12m=estimate_rolling_distinct("11"),
        customers_to_date=estimate_rolling_distinct("UNBOUNDED"),
    )


def refinance_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each loan's parent, root and depth in its refinance chain, along with the chain size.

    A link requires an unreversed refinance payment that references a loan which started after the old one.
    If a loan refinanced several others, the one with the lowest ID is its parent.
    """
    sources = LoanBook.of(spark, source).sources
    accounts = project(
        sources["loan_account"], "loan_id", "loan_name", started="accrual_start_date"
    )
    links = materialize(
        _refinance_links(accounts, sources["payment_transaction"]), "refinance_links"
    )
    chains = project(
        project(accounts, node="loan_id")
        .join(links, "node", "left")
        .join(find_roots(links), "node", "left"),
        loan_id="node",
        prior_loan_id="parent",
        root_loan_id="coalesce(root, node)",
        chain_depth="coalesce(depth, 0)",
    )
    return with_group_totals(
        chains, ["root_loan_id"], "loan_id", chain_size=("sum", "1")
    )


def _refinance_links(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Map each refinancing loan (``node``) to its ``parent``. Names can repeat, so the join key includes start date."""
    loans = accounts.where("started IS NOT NULL")
    payoffs = (
        project(ledger.refinance_payoffs(payments), "loan_id", "refi_loan_name")
        .distinct()
        .join(loans, "loan_id")
    )
    loan_starts = summarize(
        union_by_name(
            project(
                payoffs, "started", loan_name="refi_loan_name", old_loan_id="loan_id"
            ),
            loans,
        ),
        ["loan_name", "started"],
        old_loan_id="min(old_loan_id)",
    )
    parents = derive(
        loan_starts,
        parent=f"min(old_loan_id) {over(['loan_name'], ['started'], PRECEDING_ROWS_FRAME)}",
    )
    links = loans.join(parents.where("parent IS NOT NULL"), ["loan_name", "started"])
    return project(links, "parent", node="loan_id")


def referral_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's referral network (connected component) with its size, loan count and amount lent."""
    book = LoanBook.of(spark, source)
    valid_contacts = book.sources["contact"].where("customer_id IS NOT NULL")
    contacts = dimension.published(valid_contacts, "customer_id", "ambassador_id")
    loans = dimension.published(
        book.with_customer(book.sources["loan_account"]), "customer_id", "orig_loan_amt"
    )
    customers = summarize(
        union_by_name(
            contacts, derive(loans.where("customer_id IS NOT NULL"), is_loan="true")
        ),
        ["customer_id AS node"],
        loans="count(is_loan)",
        lent="coalesce(sum(orig_loan_amt), 0)",
    )
    customers = materialize(customers, "customers")
    candidate_edges = project(contacts, a="customer_id", b="ambassador_id")
    referrals = candidate_edges.join(project(customers, b="node"), "b", "left_semi")
    members = derive(
        customers.join(connected_components(referrals), "node", "left"),
        network_id="coalesce(component, node)",
    )
    members_with_totals = with_group_totals(
        members,
        ["network_id"],
        "node",
        network_size=("sum", "1"),
        network_loans=("sum", "loans"),
        network_lent=("sum", "lent"),
    )
    return project(
        members_with_totals,
        "node AS customer_id",
        "network_id",
        "network_size",
        "network_loans",
        network_loan_amt=cast_total("network_lent"),
    )
