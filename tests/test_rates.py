"""Tests for the interest rate history, using hand-calculated expected values."""

import pytest

from tallybook import LoanBook
from tallybook.plans.rates import net_rate_changes
from tests.books import BookBuilder
from tests.expected import ByLoan

OPEN_END_DATE = "9999-12-31"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    builder = BookBuilder()
    for loan_id, edits in {
        "undone": [(10, 12), (12, "10.00")],
        "corrected": [(10, 12), (12, 15)],
        "three": [(10, 12), (12, 15), (15, 10)],
        "unchanged": [(10, 10)],
        "unreadable": [("N/A", " 7.5 ")],
    }.items():
        for old_rate, new_rate in edits:
            builder.rate_edit(loan_id, "2024-03-05 23:30", old_rate, new_rate)

    for loan_id in ("eve", "off_cycle", "there_and_back", "interrupted", "same_start"):
        builder.payout(loan_id, "2024-03-01", 100)
    for loan_id in ("eve", "off_cycle"):
        builder.payment(loan_id, "2024-03-06", 5, reversed=True)
        builder.payment(loan_id, "2024-03-09", 5)
    for loan_id in (
        "eve",
        "off_cycle",
        "eve_unfunded",
        "there_and_back",
        "interrupted",
        "same_start",
    ):
        builder.rate_edit(loan_id, "2024-03-09", 30, 20)
    builder.due("eve", "2024-03-10", 5)
    builder.due("eve_unfunded", "2024-03-10", 5)
    builder.rate_edit("there_and_back", "2024-03-20", 20, 30)
    builder.rate_edit("same_start", "2024-03-12", 20, 15)
    builder.payment("interrupted", "2024-03-11", 5)
    builder.due("interrupted", "2024-03-15", 5)
    builder.rate_edit("interrupted", "2024-03-14", 20, 25)
    builder.payment("interrupted", "2024-03-17", 5)
    builder.rate_edit("interrupted", "2024-03-20", 25, 30)
    return builder.write(tmp_path_factory.mktemp("rates"))


@pytest.fixture(scope="module")
def changes(spark, folder):
    return ByLoan(net_rate_changes(spark, folder))


@pytest.fixture(scope="module")
def history(spark, folder):
    return ByLoan(LoanBook.of(spark, folder).rate_history)


@pytest.mark.parametrize(
    ("loan_id", "expected"),
    [
        ("undone", []),
        ("corrected", [("2024-03-05", 10, 15)]),
        ("three", [("2024-03-05", 10, 15)]),
        ("unchanged", [("2024-03-05", 10, 10)]),
        ("unreadable", [("2024-03-05", 0, 7.5)]),
    ],
)
def test_net_rate_change_uses_first_two_edits_per_day(changes, loan_id, expected):
    assert changes(loan_id, "chng_dt", "prev_int_rate", "curr_int_rate") == expected


@pytest.mark.parametrize(
    ("loan_id", "expected"),
    [
        ("eve", [("2024-03-02", OPEN_END_DATE, 20)]),
        ("off_cycle", [("2024-03-10", OPEN_END_DATE, 20)]),
        ("eve_unfunded", [(None, OPEN_END_DATE, 20), (None, OPEN_END_DATE, 20)]),
        (
            "there_and_back",
            [("2024-03-10", "2024-03-19", 20), ("2024-03-20", OPEN_END_DATE, 30)],
        ),
        (
            "interrupted",
            [
                ("2024-03-02", "2024-03-11", 20),
                ("2024-03-12", "2024-03-17", 25),
                ("2024-03-18", OPEN_END_DATE, 30),
            ],
        ),
        (
            "same_start",
            [("2024-03-02", "2024-03-01", 20), ("2024-03-02", OPEN_END_DATE, 15)],
        ),
    ],
)
def test_effective_dates_depend_on_change_type(history, loan_id, expected):
    assert history(loan_id, "start_dt", "end_dt", "curr_int_rate") == expected
