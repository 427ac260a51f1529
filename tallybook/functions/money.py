"""Exact monetary expressions: decimal(18,2) for individual amounts, decimal(28,2) for sums and balances.

Per-loan calculations in the balance roll use integer cents. These are equally exact, and Spark adds, sorts and
stores them as primitives, whereas each high-precision decimal requires a heap allocation.
"""

AMOUNT_TYPE = "DECIMAL(18,2)"
TOTAL_TYPE = "DECIMAL(28,2)"


def cast_amount(value: str) -> str:
    """Cast ``value`` to the decimal type for individual amounts."""
    return f"CAST({value} AS {AMOUNT_TYPE})"


def cast_total(value: str) -> str:
    """Cast ``value`` to the decimal type for sums and balances."""
    return f"CAST({value} AS {TOTAL_TYPE})"


def round_to_cents(value: str) -> str:
    """Round a double to `TOTAL_TYPE`, half away from zero. Removes floating-point error first to keep ties exact."""
    return cast_total(f"CAST({value} AS DECIMAL(38,6))")


def total(value: str, window: str = "") -> str:
    """Sum ``value`` over a group or ``window``, returning 0 if there are no non-null values."""
    return cast_total(f"coalesce(sum({value}) {window}, 0)")


def sparse_total(value: str) -> str:
    """Compute the group `total` of a mostly zero ``value``, skipping zeros because high-precision sums are slow."""
    return cast_total(f"coalesce(sum({value}) FILTER (WHERE ({value}) != 0), 0)")


def sum_columns(*columns: str) -> dict[str, str]:
    """Map each column name to its `total` expression."""
    return {column: total(column) for column in columns}


def to_cents(amount: str) -> str:
    """Convert a decimal amount to integer cents."""
    return f"bigint({amount} * 100)"


def from_cents(cents: str) -> str:
    """Convert integer cents to `TOTAL_TYPE`. Skips the arithmetic for 0, since most amounts in the roll are 0."""
    return f"if(({cents}) = 0, 0, {cast_total(f'({cents}) * 0.01')})"


def columns_from_cents(*columns: str) -> dict[str, str]:
    """Map each column name to its `from_cents` expression."""
    return {column: from_cents(column) for column in columns}
