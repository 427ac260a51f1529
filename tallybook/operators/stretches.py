"""Daily time series encoded as intervals (``stretches``): one row per inclusive range ``from_dt`` to ``to_dt``.

Within an interval, each column is either constant or changes by a fixed daily increment. The row stores the
first day's values, and ``steps`` maps each changing column to its increment. Sorts and shuffles run on
intervals; exploding to daily rows is a final narrow transformation and is often unnecessary.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallybook.functions.dates import (
    OPEN_END_DATE,
    trunc_to_month,
    calendar_months_between,
)
from tallybook.functions.frames import (
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    derive,
    over,
    project,
    union_by_name,
    summarize,
)

DAY_COUNT = "(datediff(to_dt, from_dt) + 1)"
MONTH_DAYS = 31


def build_from_breakpoints(
    marks: DataFrame,
    key: str,
    last_day: str,
    carried: Sequence[str],
    **key_aggregates: str,
) -> DataFrame:
    """Convert the breakpoints in ``marks`` (each key's event dates) to intervals ending on or before ``last_day``.

    Each breakpoint has ``from_dt`` and ``precedence`` (null is lowest). The highest-precedence breakpoint of a day
    supplies the row, except for the ``carried`` columns, which are forward-filled across all breakpoints.
    ``key_aggregates`` adds aggregates over all of a key's breakpoints, including those after ``last_day``.
    """
    order = ["from_dt", "precedence"]
    intervals = derive(
        marks,
        to_dt=f"least(lead(from_dt) {over([key], order)} - 1, {last_day})",
        **{
            column: f"last({column}, true) {over([key], order, CUMULATIVE_FRAME)}"
            for column in carried
        },
        **{
            name: f"{aggregate} {over([key], order, UNBOUNDED_FRAME)}"
            for name, aggregate in key_aggregates.items()
        },
    )
    return intervals.where("from_dt <= to_dt")


def split_first_day(
    stretches: DataFrame, condition: str, first_day_cols: Sequence[str]
) -> DataFrame:
    """Where ``condition`` holds, split the first day into its own interval and zero ``first_day_cols`` after it."""
    should_split = f"({condition}) AND from_dt < to_dt"
    exploded = stretches.selectExpr(
        "*",
        f"explode(if({should_split}, array(from_dt, from_dt + 1), array(from_dt))) AS _start",
    )
    return derive(
        exploded,
        from_dt="_start",
        to_dt=f"if({should_split} AND _start = from_dt, from_dt, to_dt)",
        **{column: f"if(_start = from_dt, {column}, 0)" for column in first_day_cols},
    ).drop("_start")


def split_by_month(stretches: DataFrame, steps: Mapping[str, str]) -> DataFrame:
    """Split intervals at month boundaries and add ``month_start``."""
    months = stretches.selectExpr(
        "*",
        f"explode(sequence(0, {calendar_months_between('from_dt', 'to_dt')})) AS _months",
    )
    return (
        derive(months, month_start=f"add_months({trunc_to_month('from_dt')}, _months)")
        .transform(
            _advance_by_days,
            "greatest(datediff(month_start, from_dt), 0)",
            steps,
            from_dt="greatest(from_dt, month_start)",
            to_dt="least(to_dt, last_day(month_start))",
        )
        .drop("_months")
    )


def explode_days(stretches: DataFrame, steps: Mapping[str, str]) -> DataFrame:
    """Explode intervals into one row per day, dated ``snapshot_dt``."""
    days = stretches.selectExpr(
        "*", "explode(sequence(0, datediff(to_dt, from_dt))) AS _days"
    )
    return _advance_by_days(days, "_days", steps, snapshot_dt="from_dt + _days").drop(
        "_days", "from_dt", "to_dt"
    )


def explode_days_sorted(
    monthly_intervals: DataFrame, order: Sequence[str], steps: Mapping[str, str]
) -> DataFrame:
    """Explode intervals already split by month into daily rows, sorted by ``order`` within each partition.

    Spark loses sort order at an ``explode``, so a partitioned write after `explode_days` would re-sort the daily rows.
    A broadcast join preserves it, so this sorts the intervals and joins the day offsets of each possible length.
    """
    lengths = monthly_intervals.sparkSession.range(MONTH_DAYS, numPartitions=1)
    offsets = project(
        lengths, _span="int(id)", _days="explode(sequence(int(id), 0))"
    ).hint("broadcast")
    intervals = derive(monthly_intervals, _span="datediff(to_dt, from_dt)")
    # Spark eliminates a sort before a join unless a nondeterministic step, such as this filter, separates them.
    days = (
        intervals.sortWithinPartitions(*order)
        .where("spark_partition_id() >= 0")
        .join(offsets, "_span")
    )
    return _advance_by_days(days, "_days", steps, snapshot_dt="from_dt + _days").drop(
        "_span", "_days", "from_dt", "to_dt"
    )


def select_day(
    stretches: DataFrame, date_expr: str, steps: Mapping[str, str]
) -> DataFrame:
    """Return the rows that `explode_days` would produce for ``date_expr``, which may vary by row."""
    covering = stretches.where(f"from_dt <= {date_expr} AND to_dt >= {date_expr}")
    return _advance_by_days(
        covering, f"datediff({date_expr}, from_dt)", steps, snapshot_dt=date_expr
    ).drop("from_dt", "to_dt")


def sum_overlapping_intervals(
    stretches: DataFrame, keys: Sequence[str], **values: str
) -> DataFrame:
    """Sum constant ``values`` across each key's overlapping intervals, returning the daily totals as intervals.

    Each interval emits a positive delta on its first day and a negative delta the day after its last. Deltas are
    aggregated by day before the shuffle, so the running sum processes at most one row per key and day.
    """
    values = {"_covering": "1", **values}
    boundaries = stretches.selectExpr(
        "*",
        "inline(array(struct(from_dt AS _day, 1 AS _sign), struct(to_dt + 1 AS _day, -1 AS _sign)))",
    )
    deltas = summarize(
        boundaries,
        [*keys, "_day AS from_dt"],
        **{
            name: f"sum(_sign * coalesce({value}, 0))" for name, value in values.items()
        },
    )
    running_totals = derive(
        deltas,
        to_dt=f"lead(from_dt) {over(keys, ['from_dt'])} - 1",
        **{
            name: f"sum({name}) {over(keys, ['from_dt'], CUMULATIVE_FRAME)}"
            for name in values
        },
    )
    return running_totals.where("_covering > 0").drop("_covering")


def intersect_intervals(
    key: str, columns: Sequence[str], **series: DataFrame
) -> DataFrame:
    """Return the intervals covered by all ``series``, with one struct of constant ``columns`` per series."""
    breakpoints = [
        project(
            df,
            key,
            "from_dt",
            precedence="0",
            **{name: f"struct(to_dt, {', '.join(columns)})"},
        )
        for name, df in series.items()
    ]
    end_dates = [f"{name}.to_dt" for name in series]
    return (
        build_from_breakpoints(
            union_by_name(*breakpoints), key, OPEN_END_DATE, carried=list(series)
        )
        .where(" AND ".join(f"from_dt <= {end_date}" for end_date in end_dates))
        .transform(derive, to_dt=f"least(to_dt, {', '.join(end_dates)})")
    )


def _advance_by_days(
    stretches: DataFrame, days: str, steps: Mapping[str, str], **dates: str
) -> DataFrame:
    existing_cols = set(stretches.columns)
    incremented = {
        column: f"{column} + {days} * {step}"
        for column, step in steps.items()
        if column in existing_cols
    }
    return derive(stretches, **dates, **incremented)
