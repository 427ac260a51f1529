"""Cash forecasting."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.dates import month_index, trunc_to_month
from tallybook.functions.frames import derive, over, project, hint_sort_merge, summarize
from tallybook.functions.money import from_cents
from tallybook.mart import roll
from tallybook.mart.delinquency import OPEN_STATUS, with_status
from tallybook.models.training import fit_and_score, months_before, time_split_expr
from tallybook.operators.stretches import sum_overlapping_intervals, explode_days
from tallybook.plans.book import LoanBook, Source
from tallybook.sources.scratch import materialize

HOLDOUT_MONTHS = 6


def daily_collections_forecast(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Return actual daily regular collections and a forecast based on data available at the start of each month.

    The model is a linear regression on the previous month's daily mean and on the instalments due on and around
    each day. Instalments are limited to loans open at the previous month-end and bucketed by days past due then.
    The last six months are held out for testing.
    """
    book = LoanBook.of(spark, source)
    booked = with_status(book.booked(book.standing), book.calendar)
    positions = project(
        booked,
        "loan_id",
        "from_dt",
        "to_dt",
        "status",
        "dpd",
        cash="prin_pmt + int_pmt",
    )
    intervals = materialize(positions, "positions")
    opening_snapshots = derive(
        roll.month_end_snapshots(intervals.where(OPEN_STATUS)),
        month_start="snapshot_dt + 1",
    )
    amounts_due = summarize(
        derive(book.instalments, month_start=trunc_to_month("end_dt")).join(
            hint_sort_merge(opening_snapshots), ["loan_id", "month_start"]
        ),
        ["end_dt AS snapshot_dt"],
        due_current="sum(if(dpd = 0, double(schd_pmt_amt), 0))",
        due_late="sum(if(dpd BETWEEN 1 AND 30, double(schd_pmt_amt), 0))",
    )
    daily_totals = explode_days(
        sum_overlapping_intervals(intervals, [], cash="cash"), steps={}
    ).join(amounts_due, "snapshot_dt", "left")

    def avg_due_expr(frame: str) -> str:
        month_window = over(
            [trunc_to_month("snapshot_dt")], ["snapshot_dt"], f"ROWS BETWEEN {frame}"
        )
        return f"avg(coalesce(due_current, 0)) {month_window}"

    previous_month_window = over(
        [], [month_index("snapshot_dt")], "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    features = {
        "due_current": "due_current",
        "due_late": "due_late",
        "due_soon": avg_due_expr("CURRENT ROW AND 5 FOLLOWING"),
        "due_lately": avg_due_expr("5 PRECEDING AND CURRENT ROW"),
        "due_this_month": avg_due_expr("UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"),
        "collected_last_month": f"avg(label) {previous_month_window}",
    }
    examples = derive(
        daily_totals,
        collected_amt=from_cents("cash"),
        label="cash / 100",
        split=time_split_expr(
            "snapshot_dt", months_before(book.run_date, HOLDOUT_MONTHS)
        ),
    )
    passthrough_columns = ["snapshot_dt", "split", "collected_amt"]
    scored = fit_and_score(
        examples,
        passthrough_columns,
        features,
        lambda _: LinearRegression(solver="normal", regParam=1e-3),
        model_dir,
    )
    return project(scored, *passthrough_columns, forecast_amt="greatest(score, 0D)")
