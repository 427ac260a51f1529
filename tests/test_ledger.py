"""Tests for the ledger against hand-calculated results."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tallybook import LoanBook, Sources
from tallybook.mart import change_log
from tallybook.plans.ledger import last_event_dates, ledger_as_known
from tests.books import BookBuilder
from tests.expected import ByLoan

DATE_COLUMN = "loan_transaction_date"
MAX_AMOUNT = Decimal("9999999999999999.99")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    book = BookBuilder()
    book.payment("kinds", "2024-03-01", 1)
    book.payment("kinds", "2024-03-01", 2, refinance_ref="")
    book.payment("kinds", "2024-03-01", 4, recovery=True, refinance_ref="R")
    book.payment("kinds", "2024-03-01", 8, recovery=None)
    book.payment(
        "reversed", "2024-03-01", 5, reversed=True, modified_ts="2024-06-10 23:30"
    )

    book.other(
        "rescheduled",
        "2024-03-01",
        "Reschedule",
        total_interest_due=1,
        createddate="2024-03-01 08:00",
    )
    book.other(
        "rescheduled",
        "2024-03-01",
        "Reschedule",
        total_interest_due=2,
        createddate="2024-03-01 09:00",
    )
    book.other("rescheduled", "2024-03-01", "PrincipalAdjustment-Add", txn_amt=50)
    book.other("posted", "2024-03-01", "Charge Off", charged_off_principal=10)
    book.other("posted", "2024-03-02", "Charge Off", charged_off_principal=20)
    book.other(
        "posted", "2024-03-03", "Charge Off", charged_off_principal=30, reversed=True
    )

    for loan_id in ("posted", "logged"):
        book.edit(loan_id, "2024-04-01", change_log.CHARGE_OFF_DATE_FIELD, "2024-03-31")
        book.edit(loan_id, "2024-04-01", change_log.CHARGE_OFF_PRINCIPAL_FIELD, "1")
        book.edit(
            loan_id, "2024-04-02", change_log.CHARGE_OFF_PRINCIPAL_FIELD, "100.005"
        )
        book.edit(loan_id, "2024-04-03", change_log.BANKRUPTCY_FIELD, "Filed")
        book.edit(loan_id, "2024-04-04", change_log.BANKRUPTCY_FIELD, "Filed")
    book.edit("waived", "2024-03-10 05:30", change_log.WAIVER_FIELD, "1")
    book.edit("waived", "2024-03-11 05:30", change_log.WAIVER_FIELD, "2")
    return book.write(tmp_path_factory.mktemp("ledger"))


@pytest.fixture(scope="module")
def ledger(spark, folder):
    return ByLoan(LoanBook.of(spark, folder).ledger)


def test_payments_are_classified_by_type_and_unknown_types_are_excluded(ledger):
    assert ledger("kinds", "prin_pmt", "prin_refi", "prin_recovery_pmt") == [(1, 2, 4)]


def test_reversal_date_uses_utc(ledger):
    assert ledger("reversed", "revs_flag", "loan_reversal_date", "prin_pmt") == [
        (1, "2024-06-10", 5)
    ]


def test_keeps_latest_reschedule_per_day_and_ignores_upward_adjustments(ledger):
    assert ledger("rescheduled", "int_reschd_adj", "prin_bal_adj") == [(2, 0)]


def test_latest_unreversed_posted_charge_off_overrides_change_log(ledger):
    assert ledger("posted", DATE_COLUMN, "prin_chrg_off") == [("2024-03-02", 20)]


def test_logged_charge_off_is_counted_once_per_bankruptcy_filing(ledger):
    assert ledger("logged", DATE_COLUMN, "prin_chrg_off", "bankruptcy_flag") == [
        ("2024-03-31", 200.02, 2)
    ]


def test_single_charge_offs_option_deduplicates_logged_charge_offs(spark, folder):
    ledger = ByLoan(LoanBook(Sources(spark, folder), single_charge_offs=True).ledger)
    assert ledger("logged", "prin_chrg_off", "bankruptcy_flag") == [(100.01, 1)]


def test_waiver_dates_respect_daylight_saving_time(ledger):
    assert ledger("waived", DATE_COLUMN, "int_waived") == [
        ("2024-03-09", 1),
        ("2024-03-11", 2),
    ]


def test_last_payment_date_includes_reversed_payments(spark, folder):
    assert ByLoan(last_event_dates(spark, folder))("reversed", "max_pmt_date") == [
        ("2024-03-01",)
    ]


def test_point_in_time_ledger_ignores_reversal_not_known_before_cutoff(spark, folder):
    as_of_ledger = ByLoan(
        ledger_as_known(spark, folder, datetime(2024, 6, 10, 23, 30, tzinfo=UTC))
    )
    assert as_of_ledger("reversed", "revs_flag", "loan_reversal_date") == [(0, None)]


def test_sums_can_exceed_input_decimal_precision(spark, tmp_path):
    book = BookBuilder()
    for _ in range(20):
        book.payment("large", "2024-03-01", MAX_AMOUNT)
    assert (
        LoanBook.of(spark, book.write(tmp_path)).ledger.first().prin_pmt
        == 20 * MAX_AMOUNT
    )
