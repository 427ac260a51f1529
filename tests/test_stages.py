"""Tests for the smaller pipeline stages, using one loan book with hand-calculated expected values."""

import pytest

from tallybook import LoanBook
from tallybook.jobs.validation import history_value_quarantine
from tallybook.mart import change_log
from tallybook.plans.balances import daily_rates, month_end_balances
from tallybook.plans.delinquency import loan_first_dates
from tallybook.plans.dimension import latest_account_snapshot
from tallybook.plans.history import field_value_intervals, snapshot_change_intervals
from tallybook.plans.ledger import cleared_disbursals, ledger_movements
from tests.books import BookBuilder
from tests.expected import run_queries_concurrently

OPEN_END_DATE = "9999-12-31"


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    builder = BookBuilder()
    builder.loan("L", "2020-12-30", rate=36.5, closed="2024-06-10")
    builder.payout("L", "2020-12-01", 70, cleared=False)
    builder.payout("L", "2020-12-02", 80, reversed=None)
    builder.payout("L", "2021-01-05", 200, financed_amt=190)
    builder.payment("L", "2021-01-31", 300, 4)
    builder.due("L", "2020-12-20", 304)
    builder.rate_edit("L", "2023-06-01", "36,5", 73.2)
    builder.edit("L", "2023-06-01", change_log.CHARGE_OFF_DATE_FIELD, "2023-02-30")
    for day_and_time, queue in [
        ("01 08:00", "A"),
        ("01 09:00", "B"),
        ("03 09:00", "B"),
        ("07 23:59", None),
    ]:
        builder.edit("L", f"2024-05-{day_and_time}", "Queue", queue)
    for loan_id, day in [
        ("L", "2024-04-30"),
        ("L", "2024-05-31"),
        ("gone", "2024-05-31"),
    ]:
        builder.add("snapshot_loan_account", loan_id=loan_id, snapshot_dt=day)
    return run_queries_concurrently(
        LoanBook.of(spark, builder.write(tmp_path_factory.mktemp("stages"))),
        *(
            month_end_balances,
            daily_rates,
            loan_first_dates,
            cleared_disbursals,
            ledger_movements,
        ),
        *(
            history_value_quarantine,
            field_value_intervals,
            snapshot_change_intervals,
            latest_account_snapshot,
        ),
    )


def test_daily_rates_account_for_leap_years_only_from_2021(found):
    def get_rates_on(day: str) -> tuple:
        return found["daily_rates"].on(
            "L", day, "curr_int_rate", "curr_daily_int_rate", "int_rate_daily_metric"
        )

    assert get_rates_on("2020-12-31") == (36.5, pytest.approx(0.001), "365")
    assert (
        get_rates_on("2021-01-01")
        == get_rates_on("2021-01-31")
        == (36.5, pytest.approx(0.001), "365/366")
    )
    assert get_rates_on("2021-02-01") == (73.2, pytest.approx(0.732 / 365), "365/366")
    assert get_rates_on("2024-01-01") == (73.2, pytest.approx(0.002), "365/366")


def test_month_end_snapshots_report_last_day_movements_and_balances(found):
    snapshots = found["month_end_balances"](
        "L", "snapshot_dt", "days_on_book", "prin_pmt", "prin_end_bal"
    )
    assert (len(snapshots), snapshots[-1]) == (43, ("2024-06-30", 0, 0, 0))
    assert snapshots[0] == ("2020-12-31", 2, 0, 1000)
    # The last payment of a closed loan is treated as its payoff.
    assert snapshots[1] == ("2021-01-31", 33, 1200, 0)


def test_ledger_and_first_date_use_only_cleared_disbursals(found):
    assert found["cleared_disbursals"]("L", "grs_disb_amt", "net_disb_amt") == [
        (200, 190),
        (1000, 1000),
    ]
    assert found["loan_first_dates"]("L", "first_dt", "days_to_first_due") == [
        ("2020-12-30", -10)
    ]
    assert found["ledger_movements"](
        "L", "tran_type", "grs_disb_amt", "prin_pmt", "int_pmt"
    ) == [
        ("Disbursal", 200, 0, 0),
        ("Disbursal", 1000, 0, 0),
        ("Payment", 0, 300, 4),
    ]


def test_unparseable_values_are_quarantined(found):
    assert found["history_value_quarantine"](
        "L", "value_column", "raw_value", "expected"
    ) == [
        ("newvalue", "2023-02-30", "date"),
        ("oldvalue", "36,5", "number"),
    ]


def test_intervals_close_only_when_value_changes(found):
    assert found["field_value_intervals"].where(
        "start_dt", "end_dt", "field_value", field="Queue"
    ) == [
        ("2024-05-01", "2024-05-06", "B"),
        ("2024-05-07", OPEN_END_DATE, None),
    ]
    assert found["snapshot_change_intervals"](
        "L", "start_dt", "end_dt", "closed_date", "snapshot_count"
    ) == [
        ("2024-04-30", "2024-06-29", None, 2),
        ("2024-06-30", OPEN_END_DATE, "2024-06-10", 1),
    ]


def test_loan_missing_from_latest_snapshot_is_excluded(found):
    assert found["latest_account_snapshot"].where("loan_id", "closed_date") == [
        ("L", "2024-06-10")
    ]
