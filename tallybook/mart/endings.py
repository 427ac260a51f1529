"""Terminal loan events and the plugs (balancing amounts) that bring a loan's balances to zero.

The amounts booked at a charge-off, refinance or payoff seldom match the outstanding balance. The mart
replaces them with the amounts that clear it. Expressions here read a loan's lifetime ``total_`` columns.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallybook.functions.frames import derive, case_when, hint_sort_merge, summarize
from tallybook.functions.money import cast_total, columns_from_cents
from tallybook.mart.spine import LOAN_TERMS
from tallybook.sources.calendar import Calendar

ROLLED_AMOUNTS = (
    "grs_disb_amt",
    "prin_pmt",
    "int_pmt",
    "prin_bal_adj",
    "prin_refi",
    "int_refi",
    "prin_chrg_off",
    "int_chrg_off",
    "prin_recovery_pmt",
    "int_recovery_pmt",
    "int_reschd_adj",
)
PRINCIPAL_REDUCTIONS = ("prin_pmt", "prin_bal_adj", "prin_refi", "prin_chrg_off")
INTEREST_REDUCTIONS = ("int_pmt", "int_chrg_off", "int_refi", "int_reschd_adj")


def net_principal(prefix: str = "") -> str:
    """Return SQL for disbursed principal minus all reductions, using the columns that start with ``prefix``."""
    return (
        "("
        + " - ".join(
            prefix + amount for amount in ("grs_disb_amt", *PRINCIPAL_REDUCTIONS)
        )
        + ")"
    )


# Output column name -> expression summed over a loan's lifetime.
LIFETIME_TOTALS = {
    **{f"total_{amount}": amount for amount in ROLLED_AMOUNTS},
    "total_net_principal": net_principal(),
    "total_int_cleared": " + ".join(INTEREST_REDUCTIONS),
}


@dataclass(frozen=True)
class TerminalEvent:
    """An event type that ends a loan, with the names of its date and booked amount columns."""

    event_type: str
    day: str
    principal: str
    interest: str

    @property
    def is_booked(self) -> str:
        """SQL predicate for ledger rows that book a positive amount for this event type."""
        return f"greatest({self.principal}, {self.interest}) > 0"

    @property
    def principal_plug(self) -> str:
        """SQL for the booked principal plus the loan's residual principal balance."""
        return f"(total_{self.principal} + total_net_principal)"

    @property
    def interest_step(self) -> str:
        """SQL for the interest cleared by other means, negated. Adding accrued interest gives the interest plug."""
        return f"(total_{self.interest} - total_int_cleared)"


CHARGE_OFF = TerminalEvent(
    "CHARGE OFF", "charge_off_date", "prin_chrg_off", "int_chrg_off"
)
REFINANCE = TerminalEvent("REFINANCE", "refi_date", "prin_refi", "int_refi")
PAYOFF = TerminalEvent("PAYOFF", "payoff_date", "prin_pmt", "int_pmt")
TERMINAL_EVENTS = (CHARGE_OFF, REFINANCE, PAYOFF)

# The date of each ledger row that books the event type, including reversed rows. The latest per loan is used.
EVENT_DATES = {
    name: f"if({event.is_booked}, loan_transaction_date, NULL)"
    for name, event in (
        ("charge_off_date", CHARGE_OFF),
        ("refi_date", REFINANCE),
        ("max_pmt_date", PAYOFF),
    )
}

# The last payment of a closed loan is its payoff, unless it was both charged off and refinanced.
PAYOFF_DATE = "if(isnull(loan_closed_dt) OR (isnotnull(charge_off_date) AND isnotnull(refi_date)), NULL, max_pmt_date)"

# Final loan statuses in priority order, mapped to their effective date columns.
FINAL_STATUSES = {
    "WRITTEN OFF": "charge_off_date",
    "REFINANCED": "refi_date",
    "PAID OFF": "loan_closed_dt",
}


def final_status(date_expr: str) -> str:
    """Return SQL for the loan's final status as of ``date_expr``, which is null while the loan is open."""
    return case_when(
        (f"{date_expr} >= {date_col}", f"'{status}'")
        for status, date_col in FINAL_STATUSES.items()
    )


def is_day_in_roll(date_expr: str, calendar: Calendar) -> str:
    """Return a SQL predicate for whether the loan's daily balance roll includes ``date_expr``."""
    return f"({date_expr} >= first_dt AND {calendar.contains(date_expr)})"


def is_open(date_expr: str, calendar: Calendar) -> str:
    """Return a SQL predicate for whether the roll shows the loan as active or past due on ``date_expr``."""
    return (
        f"({is_day_in_roll(date_expr, calendar)} AND {final_status(date_expr)} IS NULL)"
    )


def is_transaction_in_roll(calendar: Calendar) -> str:
    """Return a SQL predicate for unreversed ledger rows dated within the loan's roll."""
    return f"(revs_flag = 0 AND {is_day_in_roll('loan_transaction_date', calendar)})"


def event_dates(ledger: DataFrame) -> DataFrame:
    """Return each loan's latest charge-off, refinance and payment dates."""
    return summarize(
        ledger,
        ["loan_id"],
        **{name: f"max({date_expr})" for name, date_expr in EVENT_DATES.items()},
    )


def summarize_loan_lifetimes(
    loans: DataFrame, bookings: DataFrame, calendar: Calendar, **aggregates: str
) -> DataFrame:
    """Return one row per loan in the roll, with its terms, event dates and the ``total_`` of each rolled amount.

    Extra ``aggregates`` run over the loan's ledger rows, in cents. ``counted`` flags the rows included in the roll.
    """
    total_exprs = {
        name: f"sum(if(counted, {amount}, 0))"
        for name, amount in LIFETIME_TOTALS.items()
    }
    lifetimes = summarize(
        derive(
            loans.join(hint_sort_merge(bookings), "loan_id"),
            counted=is_transaction_in_roll(calendar),
        ),
        ["loan_id", *LOAN_TERMS],
        **{name: f"max({date_expr})" for name, date_expr in EVENT_DATES.items()},
        **total_exprs,
        **aggregates,
    )
    return derive(
        lifetimes, payoff_date=PAYOFF_DATE, **columns_from_cents(*total_exprs)
    )


def compute_plugs(lifetimes: DataFrame) -> DataFrame:
    """Return one row per loan and terminal event, with the booked amounts and their plugs."""
    event_structs = ", ".join(f"""struct(
            '{event.event_type}' AS event_type, {event.day} AS event_dt,
            total_{event.principal} AS prin_booked, total_{event.interest} AS int_booked,
            {cast_total(event.principal_plug)} AS prin_plug, {cast_total(event.interest_step)} AS int_step
        )""" for event in TERMINAL_EVENTS)
    return lifetimes.selectExpr("loan_id", f"inline(array({event_structs}))").where(
        "event_dt IS NOT NULL"
    )
