"""Derive loan delinquency from scheduled instalments and payments.

Each instalment is evaluated against the regular payments made within its own billing period: nothing carries
over, and an instalment whose period is still open on the last day counts as missed until it is paid.
"""

from pyspark.sql import DataFrame

from tallybook.functions.dates import OPEN_END_DATE, utc_date
from tallybook.functions.frames import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    derive,
    case_when,
    over,
    project,
    union_by_name,
    summarize,
)
from tallybook.functions.money import from_cents, to_cents
from tallybook.mart.endings import final_status, is_day_in_roll
from tallybook.mart.ledger import PAYMENT_KINDS
from tallybook.mart.spine import build_loan_breakpoints
from tallybook.operators.intervals import close_intervals
from tallybook.operators.ordering import latest_rows
from tallybook.operators.stretches import build_from_breakpoints, split_first_day
from tallybook.sources.calendar import Calendar

FIRST_PERIOD_START = "DATE'1990-12-31'"
TOLERATED_SHORTFALL_CENTS = 2

OPEN_STATUS = "status IN ('ACTIVE', 'PAST DUE')"
PERIOD_COLUMNS = ("pmt_number", "start_dt", "end_dt", "schd_pmt_amt")


def instalments(schedule: DataFrame) -> DataFrame:
    """Return the latest instalment version for each loan and due date."""
    valid_rows = schedule.where("loan_id IS NOT NULL AND due_date IS NOT NULL")
    latest = latest_rows(
        valid_rows, ["loan_id", "due_date"], ["createddate", "schedule_id"]
    )
    return project(
        latest, "loan_id", end_dt="due_date", schd_pmt_amt="total_installment"
    )


def effective_instalments(schedule: DataFrame) -> DataFrame:
    """Return `instalments`, excluding those superseded by a reschedule before they fell due.

    The schedule does not flag superseded rows. Two or more due dates entered for a loan on the same day are treated
    as a new plan, which replaces everything due after that day. A single due date is an upsert of that instalment.
    """
    valid_rows = derive(
        schedule.where("loan_id IS NOT NULL AND due_date IS NOT NULL"),
        entered_dt=utc_date("createddate"),
    )
    versions = summarize(
        valid_rows, ["loan_id", "entered_dt"], is_plan="min(due_date) < max(due_date)"
    )
    next_plan_date = f"min(if(is_plan, entered_dt, NULL)) {over(['loan_id'], ['entered_dt DESC'], PRECEDING_ROWS_FRAME)}"
    latest = latest_rows(
        valid_rows, ["loan_id", "due_date"], ["createddate", "schedule_id"]
    )
    with_replaced_dt = latest.join(
        derive(versions, replaced_dt=next_plan_date), ["loan_id", "entered_dt"]
    )
    effective = with_replaced_dt.where("(due_date > replaced_dt) IS NOT TRUE")
    return project(
        effective, "loan_id", end_dt="due_date", schd_pmt_amt="total_installment"
    )


def periods(due_instalments: DataFrame) -> DataFrame:
    """Number each loan's billing periods, which run from the day after one due date through the next."""
    window = over(["loan_id"], ["end_dt"])
    return derive(
        due_instalments,
        pmt_number=f"row_number() {window}",
        start_dt=f"coalesce(lag(end_dt) {window} + 1, {FIRST_PERIOD_START})",
        is_final=f"lead(end_dt) {window} IS NULL",
    )


def daily_payments(payments: DataFrame) -> DataFrame:
    """Sum unreversed regular payments (principal plus interest) per loan and day, in cents."""
    regular_payments = payments.where(
        f"{PAYMENT_KINDS['pmt']} AND reversed IS NOT TRUE AND loan_id IS NOT NULL AND transaction_date IS NOT NULL"
    )
    paid_cents = " + ".join(
        f"coalesce({to_cents(column)}, 0)" for column in ("principal", "interest")
    )
    return summarize(
        regular_payments,
        ["loan_id", "transaction_date AS from_dt"],
        tot_pmt=f"sum({paid_cents})",
    )


def daily_payments_from_ledger(ledger: DataFrame) -> DataFrame:
    """Derive `daily_payments` from an existing ledger with amounts in cents."""
    valid_entries = ledger.where(
        "revs_flag = 0 AND loan_id IS NOT NULL AND loan_transaction_date IS NOT NULL"
    )
    payments = project(
        valid_entries,
        "loan_id",
        from_dt="loan_transaction_date",
        tot_pmt="prin_pmt + int_pmt",
    )
    return payments.where("tot_pmt != 0")


def build_payment_progress(
    loans: DataFrame,
    billing_periods: DataFrame,
    payments: DataFrame,
    calendar: Calendar,
    num_partitions: int,
) -> DataFrame:
    """Build date intervals with the amounts due and paid on the current instalment, in cents.

    Days outside all periods belong to period 0. Periods that start after the loan closes are flagged ``after_close``.
    """
    period = (
        f"struct(pmt_number, start_dt, end_dt, {to_cents('schd_pmt_amt')} AS amount)"
    )
    tail_period = f"struct(0 AS pmt_number, end_dt + 1 AS start_dt, {OPEN_END_DATE} AS end_dt, 0L AS amount)"
    period_starts = (
        project(
            billing_periods,
            "loan_id",
            period=f"explode(if(is_final, array({period}, {tail_period}), array({period})))",
        )
        .where(f"period.start_dt <= least(period.end_dt, {calendar.last_day})")
        .transform(derive, from_dt="period.start_dt")
    )
    loan_cols = ["first_dt", "loan_closed_dt"]
    breakpoints = union_by_name(
        period_starts,
        build_loan_breakpoints(project(loans, "loan_id", *loan_cols), calendar),
        derive(payments, precedence="1"),
    )
    intervals = project(
        build_from_breakpoints(
            breakpoints.repartition(num_partitions, "loan_id"),
            "loan_id",
            calendar.last_day,
            [*loan_cols, "period"],
        ),
        "loan_id",
        "from_dt",
        "to_dt",
        "first_dt",
        "period.start_dt",
        "period.end_dt",
        "period.amount",
        tot_pmt="coalesce(tot_pmt, 0)",
        pmt_number="coalesce(period.pmt_number, 0)",
        after_close="(period.pmt_number > 1 AND period.start_dt > loan_closed_dt) IS TRUE",
        billed_dt="if(period.pmt_number = 1, greatest(period.start_dt, first_dt), period.start_dt)",
    ).where(is_day_in_roll("from_dt", calendar))

    # ``after_close`` is constant within a period; partitioning by it lets a filter on it be pushed below this sort.
    period_window = over(
        ["loan_id", "pmt_number", "after_close"], ["from_dt"], CUMULATIVE_FRAME
    )
    running_totals = derive(intervals, cumm_tot_pmt=f"sum(tot_pmt) {period_window}")
    # Nothing is due for a period billed on a day outside the roll. A null amount stays null
    # on the billing date and becomes 0 afterwards.
    amount_due = case_when(
        [
            ("from_dt = billed_dt", "amount"),
            (is_day_in_roll("billed_dt", calendar), "coalesce(amount, 0)"),
        ],
        0,
    )
    return derive(
        split_first_day(running_totals, "tot_pmt != 0 OR amount IS NULL", ["tot_pmt"]),
        cumm_schd_pmt_amt=amount_due,
        paid_in_full_flag=f"int(({amount_due} - cumm_tot_pmt <= {TOLERATED_SHORTFALL_CENTS}) IS TRUE)",
    )


def verdicts(progress: DataFrame) -> DataFrame:
    """Return ``paid_amt`` and the payment outcome for each period that has days in the roll.

    An instalment is paid (flag 1) on the first day that payments cover it, regardless of later activity.
    Otherwise it is missed (flag 0) on the last day with a shortfall. If neither applies, the flag is null.
    """
    period_totals = summarize(
        progress.where("pmt_number > 0"),
        ["loan_id", "pmt_number", "start_dt", "end_dt", "amount"],
        paid="sum(tot_pmt)",
        covered_dt="min(if(paid_in_full_flag = 1 AND cumm_tot_pmt > 0, from_dt, NULL))",
        short_dt="max(if(paid_in_full_flag = 0 AND cumm_schd_pmt_amt > 0, to_dt, NULL))",
    )
    return project(
        period_totals,
        "loan_id",
        "pmt_number",
        "start_dt",
        "end_dt",
        schd_pmt_amt=from_cents("amount"),
        paid_amt=from_cents("paid"),
        paid_in_full_flag=case_when(
            [("covered_dt IS NOT NULL", 1), ("short_dt IS NOT NULL", 0)]
        ),
        event_dt="coalesce(covered_dt, short_dt)",
    )


def find_delinquency_transitions(outcomes: DataFrame) -> DataFrame:
    """Keep the non-null payment outcomes that differ from that of the immediately preceding instalment."""
    previous = f"lag(struct(pmt_number + 1 AS pmt_number, paid_in_full_flag)) {over(['loan_id'], ['pmt_number'])}"
    compared = derive(
        outcomes, repeats=f"struct(pmt_number, paid_in_full_flag) <=> {previous}"
    )
    return compared.where("paid_in_full_flag IS NOT NULL AND NOT repeats")


def build_delinquency_intervals(transitions: DataFrame) -> DataFrame:
    """Build the intervals in which a loan is current or delinquent, from each transition to the next."""
    starts = derive(
        transitions,
        start_dt="event_dt",
        event_number=f"row_number() {over(['loan_id'], ['pmt_number'])}",
    )
    intervals = close_intervals(starts, ["loan_id"], ["pmt_number"])
    return project(
        intervals, "loan_id", "event_number", "start_dt", "end_dt", "paid_in_full_flag"
    )


def build_delinquency_states(transitions: DataFrame) -> DataFrame:
    """Build timeline states: ``is_behind``, its start date ``since``, and a missed first instalment's due date."""

    def state(
        day: str,
        is_behind: str = "NULL",
        since: str = "NULL",
        on_first_due: str = "NULL",
    ) -> str:
        return f"struct({day} AS from_dt, {is_behind} AS is_behind, {since} AS since, {on_first_due} AS on_first_due)"

    transition = state("event_dt", is_behind="paid_in_full_flag = 0", since="event_dt")
    first_due_states = f"{state('end_dt', on_first_due='true')}, {state('end_dt + 1', on_first_due='false')}"
    is_first_missed = "pmt_number = 1 AND paid_in_full_flag = 0"
    return transitions.selectExpr(
        "loan_id",
        f"inline(if({is_first_missed}, array({transition}, {first_due_states}), array({transition})))",
    )


def with_status(intervals: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``status``, ``days_on_book``, ``dpd`` and ``frst_pmt_miss_flag``. Requires the delinquency state columns."""
    status = f"coalesce({final_status('from_dt')}, if(is_behind, 'PAST DUE', 'ACTIVE'))"
    return derive(intervals, status=status).transform(
        derive,
        days_on_book=f"if({OPEN_STATUS}, {calendar.position('from_dt', 'first_dt')}, 0)",
        dpd=f"if(status = 'PAST DUE', {calendar.position('from_dt', 'since')}, 0)",
        frst_pmt_miss_flag="int(status = 'PAST DUE' AND on_first_due IS TRUE)",
    )
