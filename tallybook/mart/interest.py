"""Interest calculations for the daily balance roll: simple daily interest on the opening principal.

Booked input amounts are in cents. Outputs are unrounded doubles in currency units.
"""

from pyspark.sql import DataFrame

from tallybook.functions.frames import (
    UNBOUNDED_FRAME,
    PRECEDING_ROWS_FRAME,
    derive,
    over,
    project,
)
from tallybook.mart.endings import (
    CHARGE_OFF,
    INTEREST_REDUCTIONS,
    PAYOFF,
    REFINANCE,
    TerminalEvent,
)
from tallybook.operators.stretches import DAY_COUNT
from tallybook.sources.calendar import Calendar

# The day count convention switches from Actual/365 Fixed to Actual/Actual on this date.
ACTUAL_YEAR_START = "DATE'2021-01-01'"

RATE_COLUMNS = ("curr_int_rate", "curr_daily_int_rate", "int_rate_daily_metric")
INTEREST_COLUMNS = ("int_beg_bal", "int_charged", *INTEREST_REDUCTIONS, "int_end_bal")


def rate_states(rate_history: DataFrame) -> DataFrame:
    """Return each ``history_rate`` with its effective date. Dated intervals have no gaps, so start dates suffice."""
    effective_rates = rate_history.where("start_dt <= end_dt")
    return project(
        effective_rates, "loan_id", from_dt="start_dt", history_rate="curr_int_rate"
    )


def with_rates(intervals: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the current and daily rates, using the contractual rate until the rate history begins."""
    is_fixed_basis = f"from_dt < {ACTUAL_YEAR_START}"
    rate = "coalesce(history_rate, int_rate_orig)"
    day_basis = f"if({is_fixed_basis}, 365, {calendar.days_in_year('from_dt')})"
    return derive(
        intervals,
        curr_int_rate=rate,
        day_basis=day_basis,
        curr_daily_int_rate=f"{rate} / {day_basis} / 100",
        int_rate_daily_metric=f"if({is_fixed_basis}, '365', '365/366')",
    )


def with_accrual(intervals: DataFrame) -> DataFrame:
    """Add daily ``int_charged``, cumulative ``cumm_int_charged`` and lifetime ``total_int_charged``.

    The sums skip days with a null rate or balance. Requires the principal and rate columns. If a loan's first
    interval has ``int_brought_forward``, it is added first, so the sums are bit-identical to a full recompute.
    """

    def null_safe_add(left: str, right: str) -> str:
        return f"coalesce({left} + {right}, {left}, {right})"

    # Adding 0 normalizes -0.0 (a negative balance on a non-accruing day) to 0.0.
    daily_interest = (
        "(prin_beg_bal / 100 * curr_daily_int_rate * loan_ammort_flag + 0D)"
    )
    carryover = (
        "int_brought_forward"
        if "int_brought_forward" in intervals.columns
        else "double(NULL)"
    )
    accruals = derive(
        intervals,
        int_charged=daily_interest,
        stretch_interest=null_safe_add(carryover, f"{daily_interest} * {DAY_COUNT}"),
    )
    with_totals = derive(
        accruals,
        int_accrued_before=f"coalesce(sum(stretch_interest) {over(['loan_id'], ['from_dt'], PRECEDING_ROWS_FRAME)}, {carryover})",
        total_int_charged=f"sum(stretch_interest) {over(['loan_id'], ['from_dt'], UNBOUNDED_FRAME)}",
    )
    return derive(
        with_totals, cumm_int_charged=null_safe_add("int_accrued_before", "int_charged")
    )


def with_true_up(intervals: DataFrame) -> DataFrame:
    """Replace the interest booked at a terminal event with the amount that clears the accrued interest.

    An event is trued up only if interest was also cleared by other means, i.e. its ``interest_step`` is nonzero.
    A payoff is left as booked if any interest was refinanced or charged off. Requires the accrual columns.
    """

    def interest_plug_expr(
        event: TerminalEvent, accrued: str = "total_int_charged"
    ) -> str:
        return f"{accrued} + {event.interest_step} / 100"

    columns = {
        column: f"{column} / 100"
        for column in ("int_reschd_adj", "cumm_int_reschd_adj")
    }
    for event in (CHARGE_OFF, REFINANCE):
        for column, op in ((event.interest, "="), (f"cumm_{event.interest}", ">=")):
            columns[column] = (
                f"if(from_dt {op} {event.day} AND {event.interest_step} != 0, {interest_plug_expr(event)}, 0)"
            )

    needs_true_up = f"{PAYOFF.interest_step} != 0 AND greatest(total_int_refi, total_int_chrg_off) <= 0"
    unpaid = "cumm_int_charged - if(has_prior_day, cumm_int_pmt - int_pmt, NULL) / 100"
    return derive(
        intervals,
        **columns,
        int_pmt=f"if(from_dt = {PAYOFF.day} AND {needs_true_up}, {interest_plug_expr(PAYOFF, unpaid)}, int_pmt / 100)",
        cumm_int_pmt=f"if(from_dt >= {PAYOFF.day} AND {needs_true_up}, {interest_plug_expr(PAYOFF)}, cumm_int_pmt / 100)",
    )


def with_interest_balances(intervals: DataFrame) -> DataFrame:
    """Add opening and closing interest balances. Unlike principal, they are not zeroed after the loan closes."""
    closing_balance, daily_change = (
        " - ".join(prefix + amount for amount in ("int_charged", *INTEREST_REDUCTIONS))
        for prefix in ("cumm_", "")
    )
    return derive(
        intervals,
        int_end_bal=closing_balance,
        int_beg_bal=f"{closing_balance} - ({daily_change})",
    )


def with_interest(intervals: DataFrame, calendar: Calendar) -> DataFrame:
    """Apply all interest transformations. Requires the principal and rate state columns."""
    return with_interest_balances(
        with_true_up(with_accrual(with_rates(intervals, calendar)))
    )
