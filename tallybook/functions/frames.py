"""DataFrame transformation helpers that take Spark SQL expression strings.

Expression strings produce the same Catalyst plan as ``Column`` objects but need one JVM call per column
instead of several per operator, which saves seconds on plans as wide as the balance roll.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def project(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select ``kept`` followed by the named expressions."""
    return rows.selectExpr(*kept, *_alias_expressions(columns))


def summarize(rows: DataFrame, keys: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` (names, or ``expression AS name``) and compute the named aggregates."""
    return rows.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, _alias_expressions(aggregates))
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent broadcasting a DataFrame with many rows per loan.

    Spark decides by compressed size, so millions of such rows can fit under the broadcast threshold.
    """
    return df.hint("merge")


def add_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Split the generated code for upstream and downstream operators into two methods, leaving the rows unchanged.

    Whole-stage codegen fuses adjacent operators into one method, which the JVM won't JIT-compile above 8,000 bytes.
    An ``explode`` starts a new method without copying rows, but Spark loses track of the output ordering.
    """
    return rows.selectExpr("*", "explode(array(0)) AS _once").drop("_once")


def over(keys: Sequence[str], order: Sequence[str] = (), frame: str = "") -> str:
    """Build the ``OVER`` clause for a window partitioned by ``keys``."""
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_by = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def case_when(rules: Iterable[tuple[str, object]], otherwise: object = "NULL") -> str:
    """Build a ``CASE`` expression from ordered ``(condition, value)`` pairs; null conditions count as false."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in rules)
    return f"CASE {branches} ELSE {otherwise} END" if branches else str(otherwise)


def _alias_expressions(columns: dict[str, str]) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in columns.items()]
