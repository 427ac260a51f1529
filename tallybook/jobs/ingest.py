"""Ingest payments from the servicing system, as full extracts or change batches."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.dates import trunc_to_month, utc_date
from tallybook.functions.frames import (
    derive,
    case_when,
    project,
    union_by_name,
    summarize,
)
from tallybook.jobs.mart import Mart, publish
from tallybook.sources.csv_files import csv_reader
from tallybook.sources.schemas import SOURCE_SCHEMAS
from tallybook.sources.scratch import materialize
from tallybook.sources.stored import MONTH_COLUMN, StoredTable

REPLICA_COLUMNS = ("loan_id", "transaction_date", "principal", "interest", "reversed")


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all extracts under ``folder`` with the payment schema, keeping corrupt records in ``unreadable_text``."""
    reader = csv_reader(
        spark, f"{SOURCE_SCHEMAS['payment_transaction']}, unreadable_text STRING"
    )
    return reader.options(
        recursiveFileLookup=True, columnNameOfCorruptRecord="unreadable_text"
    ).csv(folder)


def land_payments(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the extracts in ``folder``, load them into the ``payments`` table, and return its rows.

    Corrupt records and those missing a loan ID or date are quarantined in ``payments_set_aside`` with a reason.
    """
    mart = Mart(spark, target)
    reject_reason = case_when(
        [
            ("unreadable_text IS NOT NULL OR payment_id IS NULL", "'unreadable'"),
            ("loan_id IS NULL", "'null_loan'"),
            ("transaction_date IS NULL", "'null_date'"),
        ]
    )
    records = materialize(
        derive(read_extracts(spark, folder), reason=reject_reason).distinct(),
        "extracts",
    )
    mart.table("payments_set_aside").replace(records.where("reason IS NOT NULL"))
    return publish(
        mart.table("payments"),
        records.where("reason IS NULL").drop("reason", "unreadable_text"),
    )


def get_payment_replica(mart: Mart) -> StoredTable:
    """Return the table maintained by `upsert_payments`, partitioned by payment creation month."""
    return mart.table(
        "payment_replica", key=("payment_id",), dated_by=utc_date("createddate")
    )


def upsert_payments(replica: StoredTable, batch: DataFrame) -> None:
    """Upsert each payment's latest version by ``modified_ts``, recording the earliest timestamp as ``first_seen``.

    The upsert is idempotent and accepts batches in any order. Only new or changed payments are written.
    """
    replica.merge(compute_replica_changes(replica, batch))


def compute_replica_changes(replica: StoredTable, batch: DataFrame) -> DataFrame:
    """Return the rows to upsert, reading only the replica months in ``batch`` and shuffling only its payments."""
    version = f"struct(modified_ts, {', '.join(REPLICA_COLUMNS)})"
    batch = derive(
        batch,
        **{MONTH_COLUMN: trunc_to_month(replica.dated_by)},
        first_seen="modified_ts",
        is_stored="false",
    )
    candidates = [batch]
    if replica.exists():
        candidates.append(derive(replica.lookup(batch), is_stored="true"))
    candidates = [
        project(
            df, "payment_id", MONTH_COLUMN, "first_seen", "is_stored", version=version
        )
        for df in candidates
    ]

    # Ties go to the stored row, so a payment changes only if the batch has a later version or an earlier first_seen.
    merged = summarize(
        union_by_name(*candidates),
        ["payment_id", MONTH_COLUMN],
        latest="max(struct(version, is_stored))",
        earliest="min(struct(first_seen, NOT is_stored AS is_new))",
    )
    changed = merged.where("NOT latest.is_stored OR earliest.is_new")
    columns = [
        f"latest.version.{column} AS {column}"
        for column in (*REPLICA_COLUMNS, "modified_ts")
    ]
    return project(changed, "payment_id", *columns, "earliest.first_seen", MONTH_COLUMN)
