"""Date expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from tallybook.functions.text import quoted

OPEN_END_DATE = "DATE'9999-12-31'"
SECONDS_PER_DAY = 86_400


def date_literal(day: date | None) -> str:
    """Format ``day`` as a SQL DATE literal, or a typed null for ``None``."""
    return f"DATE'{day.isoformat()}'" if day else "CAST(NULL AS DATE)"


def timestamp_literal(timestamp: datetime) -> str:
    """Format ``timestamp`` as a SQL TIMESTAMP literal. It must be timezone-aware."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return f"TIMESTAMP'{timestamp.astimezone(UTC).isoformat()}'"


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time.min, UTC)


def utc_date(timestamp_expr: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / {SECONDS_PER_DAY})))"


def local_date(timestamp_expr: str, time_zone: str) -> str:
    """Convert a timestamp to its date in ``time_zone``, accounting for daylight saving time."""
    return utc_date(f"from_utc_timestamp({timestamp_expr}, {quoted(time_zone)})")


def trunc_to_month(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'MM')"


def month_index(date_expr: str) -> str:
    """Convert a date to an index that increases by 1 each calendar month."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def calendar_months_between(start_date: str, end_date: str) -> str:
    """Count calendar months from ``start_date`` to ``end_date``; 0 within the same month."""
    return f"({month_index(end_date)} - {month_index(start_date)})"
