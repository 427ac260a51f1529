"""Tests comparing sketch estimates and numerically solved rates with exact results."""

from math import exp, expm1

import pytest
from pytest import approx

from tallybook.audits.activity import approx_busiest_accounts
from tallybook.reports.customers import approx_paying_customers
from tallybook.reports.economics import contractual_amortization, loan_realized_yield
from tallybook.reports.portfolio import approx_balance_quantiles
from tests.books import BookBuilder
from tests.expected import ByLoan, Expected


@pytest.fixture(scope="module", params=["unruly", "sample"])
def source(request, data_dir, unruly_dir, unruly):
    sample_dir = str(data_dir / "sf0.01")
    return (
        (unruly_dir, unruly)
        if request.param == "unruly"
        else (sample_dir, Expected(sample_dir))
    )


@pytest.mark.parametrize("size", ["unruly", "sf0.1"])
def test_approx_paying_customers_is_within_two_percent(
    spark, data_dir, unruly_dir, size
):
    source_dir = unruly_dir if size == "unruly" else str(data_dir / size)
    monthly_payers = Expected(source_dir).rows(
        """SELECT year(transaction_date) * 12 + month(transaction_date) AS month, list(DISTINCT customer_id) AS payers
           FROM payment_transaction JOIN loan_profiles USING (loan_id) JOIN contact USING (contact_id)
           WHERE reversed IS NOT TRUE AND transaction_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL"""
    )
    rows = approx_paying_customers(spark, source_dir).collect()
    assert len(rows) == len(monthly_payers)
    for row in rows:
        month_index = row.month_start.year * 12 + row.month_start.month
        payers_per_window = [
            {
                payer
                for m in monthly_payers
                if 0 <= month_index - m["month"] < window_months
                for payer in m["payers"]
            }
            for window_months in (1, 12, month_index)
        ]
        assert row[1:] == approx(tuple(map(len, payers_per_window)), rel=0.02, abs=1)


def test_approx_busiest_accounts_matches_exact_heavy_hitters(spark, source):
    source_dir, oracle = source
    heavy_hitters = oracle.rows(
        """SELECT loan_id, count(*) AS edits, (sum(count(*)) OVER ())::BIGINT AS total FROM account_history
           GROUP BY loan_id QUALIFY edits >= 0.002 * total"""
    )
    assert heavy_hitters
    assert sorted(
        map(tuple, approx_busiest_accounts(spark, source_dir).collect())
    ) == sorted(tuple(row.values()) for row in heavy_hitters)


def solve_yield_by_bisection(outlay: float, receipts: list[dict]) -> float:
    low, high = -50.0, 50.0
    for _ in range(200):
        mid = (low + high) / 2
        present_value = sum(
            receipt["cash"] * exp(min(-mid * receipt["days"], 500))
            for receipt in receipts
        )
        low, high = (mid, high) if present_value > outlay else (low, mid)
    return 36500 * expm1(low)


def test_realized_yield_handles_extreme_values(spark, tmp_path):
    book = BookBuilder()
    for loan_id, principal, repaid in (
        ("windfall", "0.01", 1_000_000),
        ("wipeout", 1_000_000, "0.01"),
        ("even", 5, 5),
    ):
        book.loan(loan_id, "2024-06-01", principal, closed="2024-06-02")
        book.payment(loan_id, "2024-06-02", repaid)
    yields = {
        row.loan_id: row.annual_yield
        for row in loan_realized_yield(spark, book.write(tmp_path)).collect()
    }
    assert yields == approx(
        {"windfall": 36500 * (1e8 - 1), "wipeout": 36500 * (1e-8 - 1), "even": 0},
        rel=1e-12,
    )


def test_amortization_rounds_half_up_and_stops_at_zero_balance(spark, tmp_path):
    book = BookBuilder()
    book.loan("L", "2024-06-01", 1005, rate=36.5)
    for due_date, amount in (
        ("2024-05-01", 5),
        ("2024-06-02", 1),
        ("2024-06-12", 2000),
        ("2024-06-22", 5),
    ):
        book.due("L", due_date, amount)
    schedule = ByLoan(contractual_amortization(spark, book.write(tmp_path)))
    assert schedule("L", "pmt_number", "int_due", "prin_due", "closing_bal") == [
        (2, 1.01, 0, 1005),
        (3, 10.05, 1005, 0),
        (4, 0, 0, 0),
    ]
