"""Tests for audits against hand-calculated results. Loans have a principal of 1,000 and accrue 0.1% per day."""

import hashlib
from dataclasses import replace

import pytest

from tallybook import LoanBook
from tallybook.audits import postings, roll, sampling
from tallybook.mart import change_log
from tests.books import BookBuilder
from tests.expected import ByLoan, run_queries_concurrently


@pytest.fixture(scope="module")
def posting_book(spark, tmp_path_factory):
    book = BookBuilder()
    book.loan("L", closed="2024-06-20")
    book.loan("void", delinquency_status="CANCELED")
    book.payment("L", "2024-06-05", 1, reversed=True)
    for principal, (loan_id, day) in enumerate(
        [(None, "06-05"), ("?", "06-05"), ("L", "05-31"), ("L", "07-01")], 2
    ):
        book.payment(loan_id, f"2024-{day}", principal)
    book.payment("L", "2024-06-21", 6)
    for payment_id, day in [
        (-4, "06-10"),
        (-3, "06-10"),
        (-3, "06-10"),
        (-2, "06-12"),
        (-1, "06-15"),
    ]:
        book.payment("L", f"2024-{day}", 10, payment_id=payment_id)
    book.payout("void", "2024-06-01", 50, disbursal_id=-9)
    for txn_id in (-7, -8):
        book.other(
            "void", "2024-06-01", "PrincipalAdjustment-Add", txn_amt=50, txn_id=txn_id
        )
    return LoanBook.of(spark, book.write(tmp_path_factory.mktemp("postings")))


@pytest.fixture(scope="module")
def posted(posting_book):
    audits = (
        postings.duplicate_payment_postings,
        postings.principal_add_disbursal_match,
    )
    return run_queries_concurrently(posting_book, roll.ledger_roll_tie_out, *audits)


def test_all_eight_dispositions_reconcile_to_ledger(posting_book, posted):
    tie_out = posted["ledger_roll_tie_out"].where(
        "disposition", "row_count", "loan_count", "grs_disb_amt", "prin_pmt"
    )
    assert tie_out == [
        ("after_close", 1, 1, 0, 6),
        ("after_last_day", 1, 1, 0, 5),
        ("before_first_day", 1, 1, 0, 4),
        ("loan_not_rolled", 1, 1, 1050, 0),
        ("no_key", 1, 0, 0, 2),
        ("reversed", 1, 1, 0, 1),
        ("rolled", 4, 1, 1000, 50),
        ("unknown_loan", 1, 1, 0, 3),
    ]
    assert sum(row_count for _, row_count, *_ in tie_out) == posting_book.ledger.count()


def test_flags_duplicate_payments_within_two_days_and_ignores_redelivered_rows(posted):
    duplicates = posted["duplicate_payment_postings"].where(
        "payment_id", "earlier_payment_id", "days_apart"
    )
    assert duplicates == [(-3, -4, 0), (-2, -3, 2)]


def test_disbursal_matches_only_first_of_two_equal_adjustments(posted):
    assert posted["principal_add_disbursal_match"].where("txn_id", "disbursal_id") == [
        (-8, -9),
        (-7, None),
    ]


def test_charge_off_date_correction_is_flagged_as_overcount_and_applied_to_ledger(
    spark, tmp_path
):
    book = BookBuilder()
    for loan_id, dates in {
        "once": ["03-31"],
        "corrected": ["03-31", "03-15"],
        "bankrupt": ["03-31", "03-31"],
    }.items():
        book.edit(loan_id, "2024-04-01", change_log.CHARGE_OFF_PRINCIPAL_FIELD, "100")
        for day, charge_off_date in enumerate(dates, 1):
            book.edit(
                loan_id,
                f"2024-04-0{day}",
                change_log.CHARGE_OFF_DATE_FIELD,
                f"2024-{charge_off_date}",
            )
    book.edit("corrected", "2024-04-09", change_log.CHARGE_OFF_DATE_FIELD, None)
    for _ in range(2):
        book.edit("bankrupt", "2024-04-01", change_log.BANKRUPTCY_FIELD, "Filed")
    deduplicated_book = replace(
        LoanBook.of(spark, book.write(tmp_path)), single_charge_offs=True
    )

    overcounts = ByLoan(postings.charge_off_overcounts(spark, deduplicated_book))
    assert overcounts.where("loan_id", "extra_rows", "prin_overstated") == [
        ("bankrupt", 3, 300),
        ("corrected", 1, 100),
    ]
    assert ByLoan(deduplicated_book.ledger).where(
        "loan_id", "loan_transaction_date", "prin_chrg_off"
    ) == [
        ("bankrupt", "2024-03-31", 100),
        ("corrected", "2024-03-15", 100),
        ("once", "2024-03-31", 100),
    ]


def test_audit_sample_is_reproducible(spark, tmp_path):
    book = BookBuilder()
    loan_ids = [f"L{index}" for index in range(51)]
    for loan_id in loan_ids:
        book.loan(loan_id)
    first_id, second_id, *_ = sorted(
        loan_ids,
        key=lambda loan_id: hashlib.sha256(f"audit-2024:{loan_id}".encode()).digest(),
    )
    sample = ByLoan(sampling.audit_loan_sample(spark, book.write(tmp_path)))
    actual = sample.where("draw_number", "loan_id", "stratum_size", "sample_size")
    assert actual == [(1, first_id, 51, 2), (2, second_id, 51, 2)]
