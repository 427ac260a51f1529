"""Hand-calculated tests for the daily balance roll-forward. Loans start at 1,000 and accrue 0.1% a day."""

import pytest
from pytest import approx

from tallybook import LoanBook
from tallybook.mart import roll
from tests.books import BookBuilder
from tests.expected import ByLoan


def add_balance_cases(builder: BookBuilder) -> None:
    builder.loan("plain")
    builder.payment("plain", "2024-05-30", 77)
    builder.payment("plain", "2024-06-11", 500, 10)
    builder.payment("plain", "2024-06-12", 99, reversed=True)

    builder.loan("funded_today", "2024-07-01")
    builder.loan("void", delinquency_status="CANCELED")
    builder.loan("no_status", delinquency_status=None)
    builder.loan("too_old", "2019-06-30")
    builder.loan("old", "2020-12-30", rate=36.5)
    builder.loan("no_rate", rate=None)

    for loan_id in ("paid_off", "rescheduled"):
        builder.loan(loan_id, closed="2024-06-11")
        builder.payment(loan_id, "2024-06-11", 990, 4)
    builder.other("rescheduled", "2024-06-05", "Reschedule", total_interest_due=3)
    builder.loan("same_day", closed="2024-06-01")
    builder.payment("same_day", "2024-06-01", 1000)

    for loan_id in ("charged_off", "both"):
        builder.loan(loan_id, closed="2024-06-05" if loan_id == "both" else None)
        builder.payment(loan_id, "2024-06-02", 0, 1)
        builder.other(
            loan_id,
            "2024-06-11",
            "Charge Off",
            charged_off_principal=900,
            charged_off_interest=2,
        )
    builder.payment("both", "2024-06-08", 60, refinance_ref="R")


def add_status_cases(builder: BookBuilder) -> None:
    for loan_id, amount_paid in {
        "two_cents_short": "99.98",
        "three_cents_short": "99.97",
        "prepaid": "200",
    }.items():
        builder.loan(loan_id)
        builder.due(loan_id, "2024-06-10", 500, created="2024-05-01")
        builder.due(loan_id, "2024-06-10", 100, created="2024-05-02")
        builder.payment(loan_id, "2024-06-08", amount_paid)
    for loan_id in ("three_cents_short", "prepaid"):
        builder.due(loan_id, "2024-06-20", 100)
    builder.payment("three_cents_short", "2024-06-15", 100)
    builder.loan("running")
    builder.due("running", "2024-07-15", 100)
    builder.due("running", "2024-08-15", 100)


@pytest.fixture(scope="module")
def days(spark, tmp_path_factory):
    builder = BookBuilder()
    add_balance_cases(builder)
    add_status_cases(builder)
    return ByLoan(
        roll.to_daily_rows(
            LoanBook.of(spark, builder.write(tmp_path_factory.mktemp("roll"))).roll,
            *roll.ROLL_VALUES,
        )
    )


def test_loan_has_one_row_per_day_from_funding_to_yesterday(days):
    assert days("plain", "snapshot_dt", "days_on_book") == [
        (f"2024-06-{day:02d}", day) for day in range(1, 31)
    ]


@pytest.mark.parametrize("loan_id", ["funded_today", "void", "no_status", "too_old"])
def test_roll_excludes_out_of_scope_loans(days, loan_id):
    assert days(loan_id, "snapshot_dt") == []


def test_interest_accrues_on_opening_principal_from_second_day(days):
    columns = ("prin_beg_bal", "prin_end_bal", "int_charged", "int_end_bal")
    assert days.on("plain", "2024-06-01", *columns) == (0, 1000, 0, 0)
    assert days.on("plain", "2024-06-11", *columns) == approx((1000, 500, 1, 0))
    assert days.on("plain", "2024-06-30", *columns) == approx((500, 500, 0.5, 9.5))


@pytest.mark.parametrize(
    ("day", "basis", "label"),
    [
        ("2020-12-31", 365, "365"),
        ("2021-01-01", 365, "365/366"),
        ("2024-01-01", 366, "365/366"),
    ],
)
def test_day_count_basis_accounts_for_leap_years_only_from_2021(
    days, day, basis, label
):
    assert days.on("old", day, "curr_daily_int_rate", "int_rate_daily_metric") == (
        approx(0.365 / basis),
        label,
    )


def test_null_rate_yields_null_interest(days):
    assert days.on(
        "no_rate", "2024-06-30", "prin_end_bal", "int_charged", "int_end_bal"
    ) == (1000, None, None)


def test_payoff_clears_principal_but_leaves_unadjusted_interest(days):
    assert days.on("paid_off", "2024-06-11", "prin_pmt", "prin_end_bal", "int_pmt") == (
        1000,
        0,
        4,
    )
    assert days.on(
        "paid_off", "2024-06-30", "status", "days_on_book", "int_end_bal"
    ) == ("PAID OFF", 0, approx(6))


def test_payoff_after_reschedule_also_clears_interest(days):
    assert days.on("rescheduled", "2024-06-11", "int_pmt", "int_end_bal") == approx(
        (7, 0)
    )


def test_payoff_on_first_day_has_null_principal_payment(days):
    assert days.on(
        "same_day", "2024-06-01", "prin_beg_bal", "prin_pmt", "prin_end_bal"
    ) == (None, None, 0)


def test_charge_off_reports_balancing_and_booked_amounts(days):
    columns = (
        "prin_chrg_off",
        "prin_chrg_off_cl",
        "int_chrg_off",
        "int_chrg_off_cl",
        "prin_end_bal",
        "int_end_bal",
    )
    assert days.on("charged_off", "2024-06-11", *columns) == approx(
        (1000, 900, 9, 2, 0, 0)
    )
    assert days.on("charged_off", "2024-06-12", *columns) == approx((0, 0, 0, 0, 0, 0))


def test_terminal_statuses_follow_precedence_order(days):
    statuses = [
        days.on("both", f"2024-06-{day:02d}", "status")[0] for day in (4, 5, 8, 11)
    ]
    assert statuses == ["ACTIVE", "PAID OFF", "REFINANCED", "WRITTEN OFF"]


@pytest.mark.parametrize(
    ("loan_id", "past_due_days", "missed_first"),
    [
        ("two_cents_short", [], []),
        ("three_cents_short", range(10, 15), ["2024-06-10"]),
        ("prepaid", range(20, 31), []),
        ("running", [30], []),
    ],
)
def test_days_past_due(days, loan_id, past_due_days, missed_first):
    rows = days(loan_id, "snapshot_dt", "status", "dpd", "frst_pmt_miss_flag")
    assert [
        (day, dpd) for day, status, dpd, _ in rows if status == "PAST DUE" or dpd
    ] == [(f"2024-06-{day}", dpd) for dpd, day in enumerate(past_due_days, 1)]
    assert [day for day, _, _, missed in rows if missed] == missed_first


def test_daily_balances_reconcile_on_messy_data(spark, unruly_dir):
    daily_df = roll.to_daily_rows(
        LoanBook.of(spark, unruly_dir).roll, *roll.ROLL_VALUES
    )
    violation_counts_df = daily_df.selectExpr(
        "count(*) - count(DISTINCT loan_id, snapshot_dt)",
        "count_if(prin_beg_bal + grs_disb_amt - prin_pmt - prin_bal_adj - prin_refi - prin_chrg_off != prin_end_bal)",
        """count_if(
            abs(int_beg_bal + int_charged - int_pmt - int_chrg_off - int_refi - int_reschd_adj - int_end_bal) > 1e-8
        )""",
        "count_if((status = 'PAST DUE') != (dpd > 0))",
    )
    assert tuple(violation_counts_df.first()) == (0, 0, 0, 0)
