"""Order-dependent operators for groups of any size.

A standard window processes an entire group in one task. These operators split each group into *blocks*,
contiguous ranges of its sort order. Rows are sorted only within a block, and results are combined
across blocks using one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallybook.functions.frames import (
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    derive,
    over,
    project,
    summarize,
)
from tallybook.sources.scratch import materialize


def id_block(column: str) -> str:
    """Return a SQL expression that buckets a sequential id into blocks of 65,536 consecutive values."""
    return f"shiftright({column}, 16)"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col``.

    Spark also applies the limit map-side, so a hot key shuffles at most ``n`` rows per input split.
    """
    return derive(df, **{rank_col: f"row_number() {over(keys, order)}"}).where(
        f"{rank_col} <= {n}"
    )


def latest_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_cols``."""
    return top_n_per_group(
        df, keys, [f"{column} DESC" for column in version_cols], 1, "_recency"
    ).drop("_recency")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    block: str | None = None,
    weight: str = "1",
    limit: str = "group_size",
) -> DataFrame:
    """Add ``position``, the 1-based row number by ``order`` within a group, and ``group_size``. Keys must not be null.

    Blocks come from range partitioning, unless ``block`` provides an expression that is non-decreasing in
    ``order``. Each row represents ``weight`` identical rows and takes the position of the first. Only positions
    up to ``limit``, which may reference ``group_size``, are returned; blocks beyond it are not sorted.
    """
    block_keys = [*keys, "_block"]
    if block:
        with_blocks = derive(df, _block=block)
    else:
        # Range boundaries are sampled, so materialize the blocks to keep them consistent across both reads.
        with_blocks = materialize(
            derive(df.repartitionByRange(*keys, *order), _block="spark_partition_id()"),
            "blocks",
        )
    offsets = project(
        summarize(with_blocks, block_keys, _size=f"sum({weight})"),
        *block_keys,
        _offset=f"sum(_size) {over(keys, ['_block'], CUMULATIVE_FRAME)} - _size",
        group_size=f"sum(_size) {over(keys, ['_block'], UNBOUNDED_FRAME)}",
    )
    return (
        with_blocks.join(offsets.where(f"_offset < {limit}"), block_keys)
        .transform(
            derive,
            position=f"_offset + sum({weight}) {over(block_keys, order, CUMULATIVE_FRAME)} - {weight} + 1",
        )
        .where(f"position <= {limit}")
        .drop("_block", "_offset")
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the ``order`` columns of the group's preceding row, or null.

    ``order`` must be unique within a group, and ``block`` must be non-decreasing in that order.
    """
    sort_key = f"struct({', '.join(order)})"
    block_keys = [*keys, "_block"]
    within_blocks = derive(df, _block=f"struct({', '.join(block)})").transform(
        derive,
        previous=f"lag({sort_key}) {over(block_keys, order)}",
        _block_end=f"last({sort_key}) {over(block_keys, order, UNBOUNDED_FRAME)}",
    )
    # `previous` is null only for the first row of each block, so only those rows share a window partition.
    cross_block_lag = f"lag(_block_end) {over([*keys, 'previous'], order)}"
    return derive(
        within_blocks, previous=f"coalesce(previous, {cross_block_lag})"
    ).drop("_block", "_block_end")
