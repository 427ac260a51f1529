"""Output schema of the daily balance roll, and helpers that derive daily rows and snapshots from its intervals."""

from pyspark.sql import DataFrame

from tallybook.functions.frames import project
from tallybook.functions.money import from_cents, columns_from_cents
from tallybook.mart.endings import CHARGE_OFF, REFINANCE
from tallybook.mart.interest import INTEREST_COLUMNS, RATE_COLUMNS
from tallybook.mart.principal import PRINCIPAL_COLUMNS
from tallybook.operators import stretches as series

# Lifetime totals booked by the servicing system, reported alongside the plug on the event date.
BOOKED_COLUMNS = {
    f"{amount}_cl": f"if(from_dt = {event.day}, {from_cents(f'total_{amount}')}, 0)"
    for event in (CHARGE_OFF, REFINANCE)
    for amount in (event.principal, event.interest)
}

ROLL_MONEY = (*PRINCIPAL_COLUMNS, *BOOKED_COLUMNS)
ROLL_VALUES = (
    "days_on_book",
    "loan_closed_dt",
    "charge_off_date",
    "refi_date",
    "status",
    "dpd",
    "frst_pmt_miss_flag",
    *RATE_COLUMNS,
    *PRINCIPAL_COLUMNS,
    *INTEREST_COLUMNS,
    *BOOKED_COLUMNS,
)

# Daily increments for the columns that change within an interval. Counters at 0 are not incremented.
DAILY_INCREMENTS = {
    "days_on_book": "int(days_on_book > 0)",
    "dpd": "int(dpd > 0)",
    "cumm_int_charged": "coalesce(int_charged, 0)",
    "int_beg_bal": "coalesce(int_charged, 0)",
    "int_end_bal": "coalesce(int_charged, 0)",
}


def finalize_amounts(intervals: DataFrame) -> DataFrame:
    """Convert principal to currency units, add `BOOKED_COLUMNS`, and drop the columns still in cents."""
    passthrough_columns = [
        name for name, data_type in intervals.dtypes if data_type != "bigint"
    ]
    return project(
        intervals,
        *passthrough_columns,
        **columns_from_cents(*PRINCIPAL_COLUMNS),
        **BOOKED_COLUMNS,
    )


def compact(intervals: DataFrame) -> DataFrame:
    """Drop intermediate columns from fully computed intervals."""
    return project(intervals, "loan_id", "from_dt", "to_dt", *ROLL_VALUES)


def to_daily_rows(intervals: DataFrame, *columns: str) -> DataFrame:
    """Explode intervals into one row per loan and day with the given ``columns``."""
    return project(
        series.explode_days(intervals, DAILY_INCREMENTS),
        "loan_id",
        "snapshot_dt",
        *columns,
    )


def to_daily_rows_by_month(monthly_intervals: DataFrame) -> DataFrame:
    """Explode `to_monthly_intervals` output into full roll rows with ``month_start``, sorted by month per partition."""
    daily_rows = series.explode_days_sorted(
        monthly_intervals, ["month_start", "loan_id", "from_dt"], DAILY_INCREMENTS
    )
    return project(daily_rows, "loan_id", "snapshot_dt", *ROLL_VALUES, "month_start")


def snapshot_on_day(intervals: DataFrame, date_expr: str) -> DataFrame:
    """Return each loan's snapshot on ``date_expr``, if it has one."""
    return series.select_day(intervals, date_expr, DAILY_INCREMENTS)


def last_day_value(column: str) -> str:
    """Return SQL for the value of a `DAILY_INCREMENTS` column on the last day of its interval."""
    return f"({column} + datediff(to_dt, from_dt) * {DAILY_INCREMENTS[column]})"


def to_monthly_intervals(intervals: DataFrame) -> DataFrame:
    """Split intervals at month boundaries and add ``month_start``."""
    return series.split_by_month(intervals, DAILY_INCREMENTS)


def month_end_snapshots(intervals: DataFrame) -> DataFrame:
    """Return each loan's snapshot on the last day of every month."""
    return snapshot_on_day(to_monthly_intervals(intervals), "last_day(month_start)")
