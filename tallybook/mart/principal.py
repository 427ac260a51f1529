"""Principal calculations for the daily balance roll."""

from pyspark.sql import DataFrame

from tallybook.functions.frames import derive
from tallybook.mart.endings import (
    CHARGE_OFF,
    TERMINAL_EVENTS,
    PAYOFF,
    PRINCIPAL_REDUCTIONS,
    REFINANCE,
    net_principal,
)

PRINCIPAL_MOVEMENTS = ("grs_disb_amt", *PRINCIPAL_REDUCTIONS)
PRINCIPAL_COLUMNS = ("prin_beg_bal", *PRINCIPAL_MOVEMENTS, "prin_end_bal")


def with_principal(intervals: DataFrame) -> DataFrame:
    """Apply plugs to booked intervals and add the opening and closing principal balances, all in cents.

    Charge-off and refinance amounts are replaced by their plugs. The payoff amount is its plug minus earlier
    payments, or null if the previous day is not in the roll. Movements and balances are zero after the loan closes.
    """
    prior_payments = "if(has_prior_day, cumm_prin_pmt - prin_pmt, NULL)"
    adjusted = derive(
        intervals,
        prin_pmt=f"if(from_dt = {PAYOFF.day}, {PAYOFF.principal_plug} - {prior_payments}, prin_pmt)",
        **{
            event.principal: f"if(from_dt = {event.day}, {event.principal_plug}, 0)"
            for event in (CHARGE_OFF, REFINANCE)
        },
        **{
            f"cumm_{event.principal}": f"if(from_dt >= {event.day}, {event.principal_plug}, cumm_{event.principal})"
            for event in TERMINAL_EVENTS
        },
    )
    amounts = {
        **{movement: movement for movement in PRINCIPAL_MOVEMENTS},
        "prin_end_bal": net_principal("cumm_"),
        "prin_beg_bal": f"({net_principal('cumm_')} - {net_principal()})",
    }
    return derive(
        adjusted,
        **{
            column: f"{amount} * loan_active_flag" for column, amount in amounts.items()
        },
    )
