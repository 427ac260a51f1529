"""Bloom filters that prune a large table to a batch's keys at scan time, before any shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from tallybook.functions.frames import derive, summarize

# Maximum rows in the Bloom filter, regardless of key count. The false positive rate is 2% at 5 million keys.
BLOOM_FILTER_WORDS = 1 << 20


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df`` on its columns (null-safe), plus some false positives.

    The Bloom filter is stored as a bounded table of 64-bit words and broadcast. Rows with the
    same key values always get the same result, in every table.
    """
    return df.join(*_build_bloom_filter(keys_df), "left_semi")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``keys_df``. Each needs a separate scan."""
    bloom_filter = _build_bloom_filter(keys_df)
    return df.join(*bloom_filter, "left_semi"), df.join(*bloom_filter, "left_anti")


def apply_any_bloom_filter(df: DataFrame, *key_sets: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that pass the Bloom filter of any of ``key_sets``, using a single scan."""
    flagged = derive(df, _passes="false")
    for keys_df in key_sets:
        joined = flagged.join(*_build_bloom_filter(keys_df), "left")
        flagged = derive(joined, _passes="_passes OR _word IS NOT NULL").drop(
            "_word", "_bits"
        )
    return flagged.where("_passes").drop("_passes")


def _build_bloom_filter(keys_df: DataFrame) -> tuple[DataFrame, Column]:
    """Return the broadcast table of Bloom filter words and the join condition that tests membership."""
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = f"pmod({key_hash} >> 12, {BLOOM_FILTER_WORDS})"
    bitmask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int({key_hash} >> 6 & 63)))"
    bloom_filter = summarize(
        keys_df, [f"{word_index} AS _word"], _bits=f"bit_or({bitmask})"
    )
    return broadcast(bloom_filter), expr(
        f"_word = {word_index} AND (~_bits & {bitmask}) = 0"
    )
