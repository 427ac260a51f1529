"""Each loan's history as a small set of date intervals, with booked amounts and their running totals.

A loan spans up to five years but has activity on only a few dozen days. Those days are its breakpoints:
ledger entries, loan milestones, and rate or delinquency changes. A single shuffle co-locates a loan's
breakpoints. All inputs are already aggregated to daily grain, so the calendar bounds the largest group
regardless of how many source rows a loan has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallybook.functions.frames import (
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    derive,
    over,
    project,
    union_by_name,
)
from tallybook.mart.endings import (
    EVENT_DATES,
    LIFETIME_TOTALS,
    PAYOFF_DATE,
    ROLLED_AMOUNTS,
    is_day_in_roll,
)
from tallybook.mart.interest import ACTUAL_YEAR_START
from tallybook.mart.spine import LOAN_TERMS, lifetime_flags, build_loan_breakpoints
from tallybook.operators.stretches import build_from_breakpoints, split_first_day
from tallybook.sources.calendar import Calendar

# The net disbursal is reported alongside the gross amount, but has no running or lifetime total.
DAILY_AMOUNTS = tuple(dict.fromkeys(["grs_disb_amt", "net_disb_amt", *ROLLED_AMOUNTS]))

# Dates on which a flag, the status or the day count convention changes without a transaction.
MILESTONE_DATES = (
    "loan_start_dt + 1",
    "loan_closed_dt",
    "loan_closed_dt + 1",
    ACTUAL_YEAR_START,
)


def build_booked_intervals(
    loans: DataFrame,
    ledger_cents: DataFrame,
    calendar: Calendar,
    num_partitions: int,
    states: Sequence[DataFrame] = (),
) -> DataFrame:
    """Build the intervals for every loan in the roll, with amounts in cents and no plugs applied.

    Each interval has the loan's terms, event dates and lifetime flags, plus each amount's daily value,
    running total (``cumm_``) and lifetime total (``total_``). Each DataFrame in ``states`` has ``loan_id``,
    ``from_dt`` and additional columns whose non-null values are forward-filled from that date.
    """
    # Reversed rows add no amounts but can set an event date. A day's unreversed row (at most one) takes precedence.
    ledger_breakpoints = project(
        ledger_cents.where("loan_id IS NOT NULL AND loan_transaction_date IS NOT NULL"),
        "loan_id",
        from_dt="loan_transaction_date",
        precedence="2 - revs_flag",
        **EVENT_DATES,
        **{amount: f"if(revs_flag = 0, {amount}, 0)" for amount in DAILY_AMOUNTS},
    )
    state_columns = [
        column
        for state in states
        for column in state.columns
        if column not in ("loan_id", "from_dt")
    ]
    breakpoints = union_by_name(
        ledger_breakpoints,
        build_loan_breakpoints(loans, calendar, MILESTONE_DATES),
        *states,
    )
    intervals = build_from_breakpoints(
        breakpoints.repartition(num_partitions, "loan_id"),
        "loan_id",
        calendar.last_day,
        carried=[*LOAN_TERMS, *state_columns],
        **{name: f"max({name})" for name in EVENT_DATES},
    ).where(is_day_in_roll("from_dt", calendar))

    running_window, lifetime_window = (
        over(["loan_id"], ["from_dt"], frame)
        for frame in (CUMULATIVE_FRAME, UNBOUNDED_FRAME)
    )
    filled = derive(
        intervals,
        payoff_date=PAYOFF_DATE,
        **{amount: f"coalesce({amount}, 0)" for amount in DAILY_AMOUNTS},
    )
    with_totals = derive(
        filled,
        **{
            f"cumm_{amount}": f"sum({amount}) {running_window}"
            for amount in ROLLED_AMOUNTS
        },
        **{
            name: f"sum({amount}) {lifetime_window}"
            for name, amount in LIFETIME_TOTALS.items()
        },
    )
    return derive(
        split_first_day(with_totals, "precedence > 0", DAILY_AMOUNTS),
        has_prior_day=is_day_in_roll("from_dt - 1", calendar),
        **lifetime_flags("from_dt"),
    )
