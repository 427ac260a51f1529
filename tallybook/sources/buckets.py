"""Parquet folders bucketed by one column, so operations keyed on that column avoid a shuffle.

Spark reads bucketing metadata only from a catalog. Each reading session therefore registers a table's folders
as partitions of one external table, so a single scan co-locates their matching buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import over, project
from tallybook.functions.text import quoted

SCHEMA = "tallybook_buckets"


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets, hash-partitioned by ``key[0]`` and each sorted by the full ``key``."""

    key: Sequence[str]
    count: int

    def write(self, rows: DataFrame, folder: str, **options: str) -> None:
        """Write ``rows`` to a new folder, one task and one file per bucket."""
        spark = rows.sparkSession
        table_name = f"{SCHEMA}.writing_{uuid4().hex}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {SCHEMA}")
        writer = (
            rows.repartition(self.count, self.key[0])
            .write.bucketBy(self.count, self.key[0])
            .sortBy(*self.key)
        )
        writer.saveAsTable(table_name, "parquet", path=folder, **options)
        spark.sql(f"DROP TABLE {table_name}")

    def table(
        self, spark: SparkSession, folders: Sequence[str], schema_ddl: str
    ) -> str:
        """Register ``folders`` as the numbered ``_layer`` partitions of a bucketed table and return its name."""
        table_name = (
            f"{SCHEMA}.layers_{sha256(repr(list(folders)).encode()).hexdigest()[:32]}"
        )
        if not spark.catalog.tableExists(table_name):
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {SCHEMA}")
            spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}, _layer int) USING parquet PARTITIONED BY (_layer)
                CLUSTERED BY ({self.key[0]}) INTO {self.count} BUCKETS LOCATION {quoted(folders[0])}"""
            )
        partitions = (
            f"PARTITION (_layer = {index}) LOCATION {quoted(folder)}"
            for index, folder in enumerate(folders)
        )
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partitions)}")
        return table_name

    def latest(self, table_name: str, can_broadcast: bool) -> str:
        """Return SQL selecting each key's rows from its latest layer. Both query strategies avoid a shuffle."""
        if not can_broadcast:
            return f"SELECT * FROM (SELECT *, max(_layer) {over(self.key)} AS _top FROM {table_name}) WHERE _layer = _top"
        key_columns = ", ".join(self.key)
        join_condition = " AND ".join(
            f"old.{name} <=> changed.{name}" for name in self.key
        )
        return f"""SELECT /*+ BROADCAST(changed) */ * FROM {table_name} AS old
            LEFT ANTI JOIN (SELECT {key_columns}, max(_layer) AS _top FROM {table_name} WHERE _layer > 0 GROUP BY {key_columns}) AS changed
            ON {join_condition} AND _layer < _top"""

    def holding(self, keys: DataFrame) -> str:
        """Return a SQL predicate pruning a scan to the buckets for ``keys``. Spark itself prunes only on literals."""
        buckets = (
            project(keys, number=f"pmod(hash({self.key[0]}), {self.count})")
            .distinct()
            .collect()
        )
        file_bucket_id = r"int(regexp_extract(_metadata.file_name, r'_(\d+)\.', 1))"
        return (
            f"{file_bucket_id} IN ({', '.join(str(row.number) for row in buckets)})"
            if buckets
            else "false"
        )
