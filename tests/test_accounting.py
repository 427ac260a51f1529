"""Tests for fee income, the general ledger journal and payment allocation against hand-calculated results."""

from pytest import approx

from tallybook.audits.allocation import payment_allocation_audit
from tallybook.jobs.journal import general_ledger_journal
from tallybook.jobs.mart import Mart
from tallybook.reports.fees import deferred_fee_income
from tests.books import BookBuilder
from tests.expected import ByLoan


def test_fees_amortize_daily_and_are_released_on_loan_close(spark, tmp_path):
    book = BookBuilder()
    for entity, closed_date in (
        ("runs", None),
        ("ends", "2024-04-10"),
        ("ended before", "2024-03-01"),
    ):
        book.loan(
            entity,
            "2024-03-01",
            closed=closed_date,
            app_id="100 days",
            legal_entity=entity,
        )
    book.loan("no plan", "2024-03-01", legal_entity="")
    book.add(
        "amortization_schedule",
        app_id="100 days",
        due_date="2024-06-29",
        isdeleted=False,
    )
    for loan_id in ("runs", "ends", "ended before", "no plan"):
        book.rows["disbursal_transaction"].append(
            book.payout(loan_id, "2024-03-21", 500, financed_amt=400)
        )
    book.payout("runs", "2024-03-21", 500, financed_amt=400, reversed=True)

    monthly_fees = ByLoan(deferred_fee_income(spark, book.write(tmp_path)))
    zeros = (0, 0, 0, 0)
    for entity, expected in {
        "runs": [(100, 10, 0, 90), (0, 30, 0, 60), (0, 31, 0, 29), (0, 29, 0, 0)],
        "ends": [(100, 10, 0, 90), (0, 10, 80, 0), zeros, zeros],
        "ended before": [(100, 0, 100, 0), zeros, zeros, zeros],
        "": [(100, 100, 0, 0), zeros, zeros, zeros],
    }.items():
        columns = (
            "month_start",
            "fees_added",
            "fees_earned",
            "fees_released",
            "deferred_bal",
        )
        assert [
            row[1:] for row in monthly_fees.where(*columns, legal_entity=entity)
        ] == list(map(approx, expected))


def test_journal_posts_reversals_on_reversal_date_and_quarantines_undated_rows(
    spark, tmp_path
):
    book = BookBuilder()
    mart = Mart(spark, tmp_path / "mart")
    book.loan("L", "2024-06-01", legal_entity="Lender")
    book.payment("L", "2024-06-10", 100, 7, reversed=True, modified_ts="2024-06-12")
    book.payment("L", "2024-06-12", -5)
    book.payment("L", "2024-06-30", 20, reversed=True, modified_ts="2024-07-01")
    book.payment("L", None, 9, createddate="2024-06-02", modified_ts="2024-06-02")
    book.payment("unknown", "2024-06-03", 4, 1, recovery=True)

    daily_balances = ByLoan(
        general_ledger_journal(spark, book.write(tmp_path / "sources"), mart.target)
    )
    columns = ("posting_dt", "debit_amt", "credit_amt", "balance")
    assert daily_balances.where(
        *columns, legal_entity="Lender", account="PRINCIPAL"
    ) == [
        ("2024-06-01", 1000, 0, 1000),
        ("2024-06-10", 0, 100, 900),
        ("2024-06-12", 105, 0, 1005),
        ("2024-06-30", 0, 20, 985),
    ]
    assert daily_balances.where("account", "balance", legal_entity=None) == [
        ("CASH", 5),
        ("LOSSES", -5),
    ]
    assert sum(row["debit_amt"] - row["credit_amt"] for row in daily_balances.rows) == 0
    assert ByLoan(mart.table("journal_set_aside").read())("L", "prin_pmt") == [(9,)]
    assert (
        len(ByLoan(mart.table("general_ledger_journal").read())("unknown", "movement"))
        == 4
    )


def test_payments_are_allocated_to_interest_first_and_balances_carry_forward(
    spark, tmp_path
):
    book = BookBuilder()
    book.loan("L", "2024-06-01", closed="2024-06-05")
    book.payment("L", "2024-06-11", 0, 4)
    book.payment("L", "2024-06-16", 111, 0)
    book.other("L", "2024-06-21", "Reschedule", total_interest_due=50)
    book.payment("L", "2024-06-26", 1000, 5, refinance_ref="R")
    allocations = ByLoan(payment_allocation_audit(spark, book.write(tmp_path)))
    assert allocations("L", "cash_amt", "int_expected", "int_diff", "prin_after") == [
        approx((4, 4, 0, 1000)),
        approx((111, 11, -11, 900)),
        approx((1005, 4.5, 0.5, -100.5)),
    ]
