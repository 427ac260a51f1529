"""Bounded-size samples for fitting models and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by hashing ``key``. Input within the limit is returned in full."""
    # Filter first so that each partition does not send a full sample of its own.
    candidates = df.where(pmod(xxhash64(key), lit(max(1, df.count()))) < 2 * max_rows)
    return candidates.orderBy(F.hash(key), key).limit(max_rows)
