"""Skew-handling operators that distribute hot keys and heavily duplicated rows across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallybook.functions.frames import derive, project, summarize
from tallybook.functions.text import is_one_of

NUM_SALTS = 1024
COPIES_PER_CHUNK = 10_000


def with_group_totals(
    df: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add group-level aggregates to every row; a salted equivalent of a window over ``keys``.

    Each aggregate is ``(function, expression)``, where the function is ``min``, ``max`` or ``sum``. Groups are
    salted by a hash of ``spread_by``, so only partial aggregates, further combined map-side, are shuffled to
    a single task. Keys must not be null.
    """
    salted_keys = [*keys, "_salt"]
    salted = derive(df, _salt=f"pmod(xxhash64({spread_by}), {NUM_SALTS})")
    partial_totals = summarize(
        salted,
        salted_keys,
        **{
            name: f"{function}({expr})" for name, (function, expr) in aggregates.items()
        },
    )
    merge_exprs = {
        name: f"{function}({name})" for name, (function, _) in aggregates.items()
    }
    group_totals = derive(
        summarize(partial_totals, keys, **merge_exprs, _salt="collect_list(_salt)"),
        _salt="explode(_salt)",
    )
    return project(salted.join(group_totals, salted_keys), *df.columns, *aggregates)


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping keys to a potentially skewed DataFrame.

    Spark splits a skewed join only if both sides come directly from the join's shuffle. An aggregate
    would skip that shuffle because it is already partitioned by the join keys.
    """
    return aggregated_df.hint("rebalance")


def find_hot_keys(df: DataFrame, key: str, support: float) -> list[str]:
    """Return up to ``1 / support`` values of a string column, including all with a frequency above ``support``."""
    return df.where(f"{key} IS NOT NULL").freqItems([key], support).first()[0]


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, hot_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join, salting only ``hot_keys``. Intended for streaming, where Spark does not split skewed joins."""
    is_hot = is_one_of(key, *hot_keys)
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {NUM_SALTS - 1}, 0))) AS _salt"
    )
    salted = derive(
        df, _salt=f"if({is_hot}, int(pmod(xxhash64({spread_by}), {NUM_SALTS})), 0)"
    )
    return salted.join(replicated_lookup, [key, "_salt"]).drop("_salt")


def repartition_across_cluster(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` across the whole cluster, for work that is large relative to its input.

    The partition count is explicit because Spark would otherwise base it on input size alone.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in ``copies``."""
    return summarize(df, df.columns, copies="count(*)")


def repeat_rows(df: DataFrame) -> DataFrame:
    """Invert `count_copies`: emit each row ``copies`` times, with a 0-based ``copy_index``.

    Each row's copies are generated in chunks that are distributed across the cluster.
    """
    chunks = df.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {COPIES_PER_CHUNK}L)) AS _chunk"
    )
    return (
        repartition_across_cluster(chunks, *chunks.columns)
        .selectExpr(
            "*",
            f"explode(sequence(_chunk, least(_chunk + {COPIES_PER_CHUNK}, copies) - 1)) AS copy_index",
        )
        .drop("_chunk", "copies")
    )
