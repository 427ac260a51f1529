"""Partition the large source tables by date so that nightly jobs can prune most of their files."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.dates import date_literal, trunc_to_month, utc_date
from tallybook.functions.frames import derive, union_by_name, summarize
from tallybook.plans.book import LoanBook, Source
from tallybook.sources.schemas import SOURCE_SCHEMAS
from tallybook.sources.scratch import create_scratch_folder
from tallybook.sources.tables import ARRIVED, BOOKED, TIMESTAMP_COLUMNS, Sources

# Partition columns for the large tables that a nightly run reads only in part.
PARTITION_COLUMNS = {
    "payment_transaction": (BOOKED, ARRIVED),
    "account_history": ("field", ARRIVED),
    "snapshot_loan_account": ("snapshot_dt",),
}


def lay_out_sources(
    spark: SparkSession, source: Source, target: str | None = None, open_days: int = 7
) -> DataFrame:
    """Copy the sources to a new ``target`` directory using `PARTITION_COLUMNS`, and count rows per top-level partition.

    Each of the last ``open_days`` days gets its own arrival partition, and all older rows share one. A replica that
    maintains this layout writes new or changed rows to their arrival date's partition and removes the old version.
    """
    book = LoanBook.of(spark, source)
    book.sources.verify(SOURCE_SCHEMAS)
    target_sources = Sources(
        spark, str(target or create_scratch_folder(spark, "sources"))
    )
    for table in SOURCE_SCHEMAS:
        df, partition_columns = book.sources[table], PARTITION_COLUMNS.get(table, ())
        utc_dates = [
            utc_date(column) for column in TIMESTAMP_COLUMNS if column in df.columns
        ]
        arrival_date = f"greatest({date_literal(book.run_date)} - {open_days + 1}, {', '.join(utc_dates)})"
        partition_exprs = {
            BOOKED: trunc_to_month("transaction_date"),
            ARRIVED: arrival_date,
        }
        if partition_columns:
            with_dates = derive(
                df,
                **{
                    column: partition_exprs[column]
                    for column in partition_columns
                    if column in partition_exprs
                },
            )
            df = with_dates.hint("rebalance", *partition_columns).sortWithinPartitions(
                *partition_columns, "loan_id"
            )
        df.write.parquet(
            target_sources.path(table), partitionBy=partition_columns or None
        )

    def count_partition_rows(table: str, column: str) -> DataFrame:
        # An empty table has no partition directories, so the column may be missing.
        df = target_sources.with_folders(table)
        partition_value = (
            f"string({column if column in df.columns else 'NULL'}) AS folder"
        )
        return summarize(
            df, [f"'{table}' AS table_name", partition_value], row_count="count(*)"
        )

    return union_by_name(
        *(
            count_partition_rows(table, columns[0])
            for table, columns in PARTITION_COLUMNS.items()
        )
    )
