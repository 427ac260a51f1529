"""Validity intervals for point-in-time lookups of loan attributes."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.dates import utc_date
from tallybook.functions.frames import UNBOUNDED_FRAME, derive, over, project
from tallybook.mart.change_log import EDIT_ORDER
from tallybook.operators.intervals import change_points, close_intervals
from tallybook.operators.ordering import latest_rows
from tallybook.plans.book import LoanBook, Source

SNAPSHOT_VALUES = ("maturity_date_current", "closed_date", "interest_rate")


def field_value_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per loan, field and interval of unchanged value, using the latest edit of each day."""
    history = LoanBook.of(spark, source).sources["account_history"]
    keys = ["loan_id", "field"]
    edits = project(
        history,
        *keys,
        *EDIT_ORDER,
        start_dt=utc_date("createddate"),
        field_value="newvalue",
    )
    latest_daily_edits = latest_rows(edits, [*keys, "start_dt"], EDIT_ORDER)
    intervals = close_intervals(
        change_points(latest_daily_edits, keys, ["start_dt"], ["field_value"]), keys
    )
    return project(intervals, *keys, "start_dt", "end_dt", "field_value")


def snapshot_change_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse each loan's consecutive unchanged snapshots into intervals, with a snapshot count for each."""
    snapshots = (
        LoanBook.of(spark, source)
        .sources["snapshot_loan_account"]
        .withColumnRenamed("snapshot_dt", "start_dt")
    )
    loan_window = over(["loan_id"], ["start_dt"])
    unbounded_window = over(["loan_id"], ["start_dt"], UNBOUNDED_FRAME)
    with_counts = derive(
        snapshots,
        from_here=f"count(*) {unbounded_window} - row_number() {loan_window} + 1",
    )
    intervals = close_intervals(
        change_points(with_counts, ["loan_id"], ["start_dt"], SNAPSHOT_VALUES),
        ["loan_id"],
    )
    snapshot_count_expr = f"from_here - coalesce(lead(from_here) {loan_window}, 0)"
    return project(
        intervals,
        "loan_id",
        "start_dt",
        "end_dt",
        *SNAPSHOT_VALUES,
        snapshot_count=snapshot_count_expr,
    )
