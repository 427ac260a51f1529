"""Helpers for testing physical plans."""

import io
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession

# Simulate cluster scale, where no table is small enough for an automatic broadcast join.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session config, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def measure_max_shuffle_rows(df: DataFrame, into: str = "") -> int:
    """Execute ``df`` and return the maximum number of rows written by a single shuffle.

    If ``into`` is set, only consider shuffles feeding an operator whose name starts with it.
    """
    df.toArrow()
    shuffles = _iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan(), "")
    return max(
        (row_count for consumer, row_count in shuffles if consumer.startswith(into)),
        default=0,
    )


def _iter_shuffle_row_counts(plan, consumer: str) -> Iterator[tuple[str, int]]:
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        yield from _iter_shuffle_row_counts(plan.executedPlan(), consumer)
    elif node_name.endswith("QueryStage"):
        yield from _iter_shuffle_row_counts(plan.plan(), consumer)
    elif node_name == "Exchange":
        yield consumer, plan.metrics().apply("shuffleRecordsWritten").value()
    elif re.search("Window|Join|Aggregate", node_name):
        consumer = node_name
    for index in range(plan.children().size()):
        yield from _iter_shuffle_row_counts(plan.children().apply(index), consumer)
