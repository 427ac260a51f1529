"""Build effective-dated interest rate intervals from rate edits.

An edit's date is not its effective date. Interest is billed from one transaction to the next, so a
permanent change is backdated to the day after the last transaction. A temporary change, identified
by the later change that reverts it, applies between the two edits.
"""

from pyspark.sql import DataFrame

from tallybook.functions.frames import (
    derive,
    case_when,
    over,
    project,
    hint_sort_merge,
    summarize,
)
from tallybook.mart.change_log import EDIT_ORDER
from tallybook.operators.intervals import close_intervals, with_latest_event
from tallybook.operators.ordering import top_n_per_group

LOAN_DAY_KEY = ("loan_id", "chng_dt")


def first_two_daily_edits(edits: DataFrame) -> DataFrame:
    """Return the first two rate edits per loan and day, numbered by ``edit_number``. Later edits are ignored."""
    return top_n_per_group(edits, LOAN_DAY_KEY, EDIT_ORDER, 2, "edit_number")


def net_daily_edits(ranked_edits: DataFrame) -> DataFrame:
    """Return one row per loan and edit date. The second edit overrides the first; ``undone`` flags a revert."""
    daily_edits = summarize(
        ranked_edits,
        LOAN_DAY_KEY,
        prev_int_rate="min_by(prev_int_rate, edit_number)",
        curr_int_rate="max_by(curr_int_rate, edit_number)",
        edits="count(*)",
    )
    return derive(
        daily_edits, undone="edits > 1 AND prev_int_rate = curr_int_rate"
    ).drop("edits")


def net_changes(edits: DataFrame) -> DataFrame:
    """Return at most one net rate change per loan and day."""
    return (
        net_daily_edits(first_two_daily_edits(edits)).where("NOT undone").drop("undone")
    )


def eves(schedule: DataFrame) -> DataFrame:
    """Return the day before each due date, across all schedule versions."""
    return project(schedule, "loan_id", exp_pmt_dt="due_date - 1")


def classify_changes(
    changes: DataFrame, pre_due_dates: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Classify each net rate change and determine its effective date.

    Adds ``on_eve`` (made the day before a due date), ``chng_dt_adj`` (the backdated effective date of
    such a change), and, for use where that is null, ``temp_rate_chng_flag`` and ``start_dt``.
    """
    # Group by exactly the join key so the join does not shuffle these rows again.
    pre_due_keys = summarize(
        project(pre_due_dates, "loan_id", chng_dt="exp_pmt_dt"),
        LOAN_DAY_KEY,
        on_eve="true",
    )
    with_transaction_dates = with_latest_event(
        changes.join(hint_sort_merge(pre_due_keys), list(LOAN_DAY_KEY), "left"),
        ledger.where("revs_flag = 0 AND loan_id IS NOT NULL"),
        key="loan_id",
        probe_day="chng_dt",
        event_day="loan_transaction_date",
    ).transform(
        derive,
        on_eve="on_eve IS TRUE",
        chng_dt_adj="if(on_eve, event_before + 1, NULL)",
    )

    # A change already classified as permanent cannot be matched as part of a temporary change/revert pair.
    loan_window = over(["loan_id"], ["chng_dt"])
    paired = derive(
        with_transaction_dates,
        goes_out=f"prev_int_rate = lead(if(chng_dt_adj IS NULL, curr_int_rate, NULL)) {loan_window}",
        comes_back=f"curr_int_rate = lag(if(chng_dt_adj IS NULL, prev_int_rate, NULL)) {loan_window}",
    )
    return project(
        paired,
        *changes.columns,
        "on_eve",
        "chng_dt_adj",
        temp_rate_chng_flag="int((goes_out OR comes_back) IS TRUE)",
        start_dt=case_when(
            [("goes_out", "chng_dt + 1"), ("comes_back", "chng_dt")],
            "event_on_or_before + 1",
        ),
    )


def permanent_changes(classified: DataFrame) -> DataFrame:
    """Return the changes made the day before a due date."""
    return project(
        classified.where("on_eve"),
        *LOAN_DAY_KEY,
        "chng_dt_adj",
        "curr_int_rate",
        "prev_int_rate",
    )


def remaining_changes(classified: DataFrame) -> DataFrame:
    """Return the changes that could not be backdated from the day before a due date."""
    remaining = classified.where("chng_dt_adj IS NULL")
    return project(
        remaining,
        *LOAN_DAY_KEY,
        "prev_int_rate",
        "curr_int_rate",
        "temp_rate_chng_flag",
        "start_dt",
    )


def rate_intervals(classified: DataFrame) -> DataFrame:
    """Return one interval for each permanent change and each remaining change.

    A change made the day before a due date with no earlier transaction is both, so it appears twice, once with
    a null start date. When changes share a start date, the latest applies and the others become empty intervals.
    """
    start_dates = case_when(
        [
            ("chng_dt_adj IS NOT NULL", "array(chng_dt_adj)"),
            ("on_eve", "array(chng_dt_adj, start_dt)"),
        ],
        "array(start_dt)",
    )
    interval_starts = project(
        classified, *LOAN_DAY_KEY, "curr_int_rate", start_dt=f"explode({start_dates})"
    )
    intervals = close_intervals(
        interval_starts, ["loan_id"], ["start_dt NULLS LAST", "chng_dt"]
    )
    return project(intervals, "loan_id", "start_dt", "end_dt", "curr_int_rate")
