"""Readers for the source tables, in their current state or as of a point in time."""

from collections.abc import Collection
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import cache, cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from tallybook.functions.dates import date_literal, timestamp_literal, trunc_to_month
from tallybook.functions.frames import derive, project
from tallybook.functions.text import is_one_of
from tallybook.sources.calendar import Calendar
from tallybook.sources.files import HadoopFolder
from tallybook.sources.schemas import AT_LEAST_ONCE_TABLES, SOURCE_SCHEMAS

BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024

SNAPSHOT_TABLE = "snapshot_loan_account"
TIMESTAMP_COLUMNS = ("createddate", "modified_ts")

# Optional partition columns in addition to a source's declared schema. A row's timestamps are never later than
# its `ARRIVED` date, and its transaction date falls within its `BOOKED` month.
ARRIVED, BOOKED = "arrived_dt", "booked_month"


class SourceSchemaError(Exception):
    """A source table is missing or does not match its declared schema."""


@dataclass(frozen=True)
class Sources:
    """The source tables in ``location``, each a Parquet file or directory named ``<table>.parquet``.

    If ``checked``, each table's schema is validated before its first read. If ``deduplicated``, redelivered rows
    are dropped. Any partitioning is supported; `ARRIVED`, `BOOKED` and ``snapshot_dt`` enable partition pruning.
    """

    spark: SparkSession
    location: str
    cutoff: datetime | None = None
    checked: bool = False
    deduplicated: bool = False
    _verified: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def __getitem__(self, table: str) -> DataFrame:
        return self._declared(table, self.with_folders(table))

    def with_folders(self, table: str) -> DataFrame:
        """Read a table as stored, including any partition columns."""
        if self.checked and table not in self._verified:
            self.verify([table])
        return self._read(table)

    def arrivals(self, table: str, since: datetime | None) -> DataFrame:
        """Read the rows created or modified at or after ``since``, if given, pruning older partitions."""
        df = self.with_folders(table)
        if since and ARRIVED in df.columns:
            df = df.where(f"{ARRIVED} >= {date_literal(since.astimezone(UTC).date())}")
        if since:
            df = df.where(
                " OR ".join(
                    f"{column} >= {timestamp_literal(since)}"
                    for column in TIMESTAMP_COLUMNS
                    if column in df.columns
                )
            )
        return self._declared(table, df)

    def booked_around(self, table: str, dates_df: DataFrame) -> DataFrame:
        """Read a superset of the rows for the dates in ``dates_df`` (one nullable column), pruning other months."""
        df = self.with_folders(table)
        if BOOKED in df.columns:
            months = (
                project(
                    dates_df,
                    month=f"coalesce(string({trunc_to_month(dates_df.columns[0])}), '')",
                )
                .distinct()
                .collect()
            )
            df = df.where(
                is_one_of(
                    f"coalesce(string({BOOKED}), '')", *(row.month for row in months)
                )
            )
        return self._declared(table, df)

    @property
    def latest_snapshot(self) -> DataFrame:
        """The latest account snapshot. Avoids a full scan if the table is partitioned by ``snapshot_dt``."""
        snapshots = self[SNAPSHOT_TABLE]
        partition_dates = [
            name.partition("=")[2][:10]
            for name in self._partitions(SNAPSHOT_TABLE)
            if name.startswith("snapshot_dt=")
        ]
        for snapshot_date in sorted(set(partition_dates), reverse=True):
            # A partition may be empty or excluded by the cutoff.
            if not (
                snapshot := snapshots.where(f"snapshot_dt = DATE'{snapshot_date}'")
            ).isEmpty():
                return snapshot
        return snapshots.where(
            col("snapshot_dt") == snapshots.selectExpr("max(snapshot_dt)").scalar()
        )

    @cached_property
    def calendar(self) -> Calendar:
        """The finance calendar."""
        return Calendar.of_table(self["calendar"])

    @cached_property
    def loan_count(self) -> int:
        """The number of loan accounts, used to size jobs."""
        return self["loan_account"].count()

    @cached_property
    def payment_count(self) -> int:
        """The number of stored payments, used to size ledger processing."""
        return self.with_folders("payment_transaction").count()

    def lookup(self, table: str) -> DataFrame:
        """Read a lookup table, with a broadcast hint if its files are small. Larger ones fall back to a shuffle join."""
        should_broadcast = (
            HadoopFolder(self.spark, self.path(table)).size_in_bytes()
            <= BROADCAST_LIMIT_BYTES
        )
        return broadcast(self[table]) if should_broadcast else self[table]

    def verify(self, tables: Collection[str]) -> None:
        """Validate schemas, raising `SourceSchemaError` with all missing tables and missing or mistyped columns.

        Reading with a declared schema would silently turn a missing column into nulls.
        """
        errors = [error for table in tables for error in self._problems(table)]
        if errors:
            raise SourceSchemaError("; ".join(errors))
        self._verified.update(tables)

    def as_known(self, cutoff: datetime) -> Self:
        """Return a point-in-time view that excludes entries, reversals and snapshots at or after ``cutoff``."""
        return replace(self, cutoff=min(cutoff, self.cutoff or cutoff))

    def path(self, table: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        return f"{self.location.rstrip('/')}/{table}.parquet"

    def _declared(self, table: str, raw_df: DataFrame) -> DataFrame:
        df = (
            raw_df
            if raw_df.columns == _schema(table).names
            else raw_df.select(_schema(table).names)
        )
        df = (
            df.distinct() if self.deduplicated and table in AT_LEAST_ONCE_TABLES else df
        )
        return _rows_as_of(df, self.cutoff) if self.cutoff else df

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SOURCE_SCHEMAS[table]).parquet(self.path(table))

    def _partitions(self, table: str) -> list[str]:
        return HadoopFolder(self.spark, self.path(table)).names_like("*=*")

    def _stored_types(self, table: str) -> dict[str, str] | None:
        path = self.path(table)
        if not HadoopFolder(self.spark, path).names():
            return None
        # Timestamps stored without a time zone are UTC and are read as such, so accept timestamp_ntz.
        return {
            name: data_type.removesuffix("_ntz")
            for name, data_type in self.spark.read.parquet(path).dtypes
        }

    def _problems(self, table: str) -> list[str]:
        actual_types = self._stored_types(table)
        if actual_types is None:
            return [f"table {table} is missing"]
        expected_types = {
            column.name: column.dataType.simpleString() for column in _schema(table)
        }
        return [
            f"{table}.{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
            for column, data_type in expected_types.items()
            if actual_types.get(column) != data_type
        ]


class CatalogSources(Sources):
    """The source tables in the catalog schema given by ``location``, such as ``warehouse.servicing``."""

    def lookup(self, table: str) -> DataFrame:
        """Read a lookup table. Spark uses catalog statistics to decide whether to broadcast it."""
        return self[table]

    def _read(self, table: str) -> DataFrame:
        df = self.spark.table(f"{self.location}.{table}")
        return df.to(
            StructType(
                [
                    *_schema(table),
                    *(
                        column
                        for column in df.schema
                        if column.name in (ARRIVED, BOOKED)
                    ),
                ]
            )
        )

    def _partitions(self, table: str) -> list[str]:
        qualified_name = f"{self.location}.{table}"
        if not any(
            column.isPartition
            for column in self.spark.catalog.listColumns(qualified_name)
        ):
            return []
        return [
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
        ]

    def _stored_types(self, table: str) -> dict[str, str] | None:
        qualified_name = f"{self.location}.{table}"
        return (
            dict(self.spark.table(qualified_name).dtypes)
            if self.spark.catalog.tableExists(qualified_name)
            else None
        )


@cache
def _schema(table: str) -> StructType:
    return StructType.fromDDL(SOURCE_SCHEMAS[table])


def _rows_as_of(df: DataFrame, cutoff: datetime) -> DataFrame:
    cutoff_sql = timestamp_literal(cutoff)
    if "createddate" in df.columns:
        df = df.where(f"createddate < {cutoff_sql}")
    if "modified_ts" in df.columns:
        df = derive(df, reversed=f"reversed AND modified_ts < {cutoff_sql}")
    if "snapshot_dt" in df.columns:
        df = df.where(f"snapshot_dt < {date_literal(cutoff.astimezone(UTC).date())}")
    return df
