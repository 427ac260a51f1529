"""Derive loan close dates from the ledger and reconcile them with those recorded in the snapshot."""

from pyspark.sql import DataFrame

from tallybook.functions.frames import derive, case_when, project, summarize
from tallybook.functions.money import from_cents
from tallybook.mart.endings import net_principal
from tallybook.sources.calendar import Calendar

# Rules for a loan's actual close date, in priority order: (name, condition, date expression).
CLOSE_DATE_RULES = (
    (
        "principal_settled",
        "settled_dt IS NOT NULL AND total_grs_disb_amt > 0",
        "greatest(settled_dt, ended_dt, last_activity_dt)",
    ),
    (
        "charged_off_or_refinanced",
        "ended_dt IS NOT NULL",
        "greatest(ended_dt, last_activity_dt)",
    ),
    ("still_running", "last_activity_dt > loan_closed_dt", "NULL"),
)


def compute_settlements(ledger_intervals: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate ledger intervals into one settlement row per loan.

    ``settled_dt`` is the date from which no principal remains outstanding; null if ``final_balance`` is
    above 0. ``ended_dt`` is the later of the charge-off and refinance dates, if either is in the roll, and
    ``last_activity_dt`` is the last date on which principal changed or a regular payment was made.
    """
    loans = summarize(
        ledger_intervals,
        ["loan_id", "first_dt", "loan_closed_dt", "total_grs_disb_amt"],
        final_balance=from_cents("max(total_net_principal)"),
        clear_from=f"max(if({net_principal('cumm_')} > 0, to_dt + 1, first_dt))",
        ended_dt="max(if(from_dt IN (charge_off_date, refi_date), from_dt, NULL))",
        last_activity_dt=f"max(if({net_principal()} != 0 OR prin_pmt != 0 OR int_pmt != 0, from_dt, NULL))",
    )
    return derive(loans, settled_dt=calendar.on_or_after("clear_from")).drop(
        "clear_from"
    )


def find_close_date_corrections(settlements: DataFrame) -> DataFrame:
    """Return the loans from `compute_settlements` whose recorded close date disagrees with `CLOSE_DATE_RULES`."""
    close_dates = project(
        settlements,
        "loan_id",
        recorded_closed_dt="loan_closed_dt",
        true_closed_dt=case_when(
            [(cond, date_expr) for _, cond, date_expr in CLOSE_DATE_RULES],
            "loan_closed_dt",
        ),
        evidence=case_when((cond, f"'{name}'") for name, cond, _ in CLOSE_DATE_RULES),
    )
    return close_dates.where("true_closed_dt IS DISTINCT FROM recorded_closed_dt")


def apply_close_date_corrections(loans: DataFrame, corrections: DataFrame) -> DataFrame:
    """Update the close dates in ``loans`` with the output of `find_close_date_corrections`."""
    close_date_expr = "if(evidence IS NULL, loan_closed_dt, true_closed_dt)"
    return derive(
        loans.join(corrections, "loan_id", "left"), loan_closed_dt=close_date_expr
    ).select(loans.columns)
