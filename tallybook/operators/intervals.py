"""Change points, validity intervals and as-of lookups.

These operators use one window partition per key, so inputs should already be aggregated to a time grain (e.g. a few
rows per key and day). Partition size is then bounded by the date range, regardless of key skew in the source.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallybook.functions.dates import OPEN_END_DATE
from tallybook.functions.frames import (
    PRECEDING_ROWS_FRAME,
    derive,
    over,
    project,
    union_by_name,
)


def change_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first row and every row whose ``value_cols`` differ from the previous row (null-safe)."""
    state = f"struct({', '.join(value_cols)})"
    flagged = derive(df, _unchanged=f"{state} <=> lag({state}) {over(keys, order)}")
    return flagged.where("NOT _unchanged").drop("_unchanged")


def close_intervals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("start_dt",)
) -> DataFrame:
    """Add ``end_dt``: the day before the next row's ``start_dt``, or ``OPEN_END_DATE`` for a key's last row."""
    return derive(
        df, end_dt=f"coalesce(lead(start_dt) {over(keys, order)} - 1, {OPEN_END_DATE})"
    )


def number_islands(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, output_col: str
) -> DataFrame:
    """Number each key's runs of overlapping intervals from 1 in ``output_col`` (gaps and islands).

    An interval continues the current island if its ``start`` is at or before the ``end`` of any earlier interval.
    """
    flagged = derive(
        intervals,
        _continues=f"{start} <= max({end}) {over(keys, [start], PRECEDING_ROWS_FRAME)}",
    )
    return derive(
        flagged,
        **{output_col: f"count_if(_continues IS NOT TRUE) {over(keys, [start])}"},
    ).drop("_continues")


def with_latest_event(
    probes: DataFrame, events: DataFrame, key: str, probe_day: str, event_day: str
) -> DataFrame:
    """Add the key's latest event dates as of ``probe_day``: ``event_before`` and ``event_on_or_before``.

    The inputs are unioned and windowed by key, so cost scales with the sum of their sizes rather than the product.
    """
    combined = union_by_name(
        derive(probes, _day=f"unix_date({probe_day})", _is_probe="true"),
        project(
            events.where(f"{event_day} IS NOT NULL"),
            key,
            _day=f"unix_date({event_day})",
            _event=event_day,
        ),
    )
    with_event_dates = derive(
        combined,
        event_before=f"max(_event) {over([key], ['_day'], 'RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}",
        event_on_or_before=f"max(_event) {over([key], ['_day'])}",
    )
    return with_event_dates.where("_is_probe").drop("_day", "_is_probe", "_event")
