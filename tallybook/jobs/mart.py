"""Storage locations and atomic publishing for the mart's tables, and the file layout of the balance roll."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallybook.functions.dates import month_index
from tallybook.functions.frames import derive
from tallybook.functions.money import cast_amount
from tallybook.jobs import totals
from tallybook.jobs.arrivals import LedgerCheckpoint
from tallybook.mart import carry, roll
from tallybook.mart.ledger import LEDGER_KEY
from tallybook.plans.book import LoanBook
from tallybook.plans.carry import closed_roll, prepared
from tallybook.session import bucket_by_bucket
from tallybook.sources.files import HadoopFolder
from tallybook.sources.scratch import create_scratch_folder
from tallybook.sources.stored import MONTH_COLUMN, Label, StoredTable
from tallybook.sources.table_set import TableSet

# Enough partitions to give each month in a five-year span its own.
MONTH_LANES = 64
# Approximate months a loan spends in the roll, so a task covering one month can handle this many times more loans.
MONTHS_PER_LOAN = 32
# A task with this many loans produces enough daily rows per month to justify its own file.
MIN_LOANS_PER_FILE = 4_000

COMPRESSION_OPTIONS = {"compression": "zstd"}
ROLL_WRITE_OPTIONS = {
    **COMPRESSION_OPTIONS,
    # These columns vary by day or by loan, so dictionary encoding only increases file size.
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in (
            "days_on_book",
            "dpd",
            "prin_beg_bal",
            "int_beg_bal",
            "int_charged",
            "int_end_bal",
        )
    },
    # A page spans hundreds of loans, so min/max statistics on values rarely allow skipping. Loan and date keep theirs.
    **{
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in roll.ROLL_VALUES
    },
    "parquet.size.statistics.enabled": "false",
}


class Mart:
    """The data mart's tables, stored under the ``target`` directory.

    In addition to the five ``published`` tables, it holds ``stretches`` (the intervals behind the roll's daily rows,
    plus each loan's closing state) and ``run_log``. A run's writes to these seven tables are committed atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        tables: TableSet | None = None,
    ):
        self.spark = spark
        self.target = (
            str(target).rstrip("/") if target else create_scratch_folder(spark, "mart")
        )
        self._tables = tables = tables or TableSet(spark, self.target)
        self.ledger = tables.table("loan_transactions", key=LEDGER_KEY, bucketed=True)
        self.eves = tables.table("exp_pmt_dts_temp")
        self.permanent_rates = tables.table("int_rate_temp_perm_rate")
        self.rate_history = tables.table("int_rate_history")
        self.stretches = tables.table(
            "daily_bal_roll_stretches",
            key=("loan_id", "from_dt"),
            bucketed=True,
            file_options=COMPRESSION_OPTIONS,
        )
        self.roll = tables.table(
            "daily_bal_roll",
            key=("loan_id", MONTH_COLUMN),
            dated_by="snapshot_dt",
            sums=roll.ROLL_MONEY,
            file_options=ROLL_WRITE_OPTIONS,
        )
        self.run_log = tables.table("run_log")
        self.published = (
            self.eves,
            self.permanent_rates,
            self.rate_history,
            self.ledger,
            self.roll,
        )

    def table(
        self, name: str, key: tuple[str, ...] = (), dated_by: str | None = None
    ) -> StoredTable:
        """Return a table in the mart's directory by name, whether predefined or not."""
        predefined = {
            table.name: table
            for table in (*self.published, self.stretches, self.run_log)
        }
        return predefined.get(name) or StoredTable(
            self.spark, f"{self.target}/{name}", key, dated_by
        )

    def pinned(self) -> Self:
        """Return a snapshot of the mart, so that successive reads see tables from the same run."""
        return type(self)(self.spark, self.target, self._tables.pinned())

    def draft(self, resume: bool = False) -> Self:
        """Return a draft whose writes are hidden from other readers. ``resume`` keeps an interrupted run's writes."""
        return (
            self
            if self._tables.draft_id
            else type(self)(self.spark, self.target, self._tables.draft(resume))
        )

    @contextmanager
    def together(self, resume: bool = False) -> Iterator[Self]:
        """Yield a `draft` and commit it if the block succeeds. A nested call joins the outer transaction."""
        draft = self.draft(resume)
        yield draft
        if draft is not self:
            draft._tables.commit()

    def name_in(self, schema: str) -> None:
        """Register the published tables in ``schema`` for SQL access, and keep them current after later writes."""
        self._tables.name_in(schema, [table.name for table in self.published])

    def superseded_paths(self) -> list[str]:
        """List the paths the mart's tables no longer need. The library leaves their deletion to a retention job."""
        names = HadoopFolder(self.spark, self.target).names()
        for workspace in [name for name in names if not self.table(name).exists()]:
            names += [
                f"{workspace}/{name}"
                for name in HadoopFolder(
                    self.spark, f"{self.target}/{workspace}"
                ).names()
            ]
        return [path for name in names for path in self.table(name).superseded_paths()]


def create_run_label(book: LoanBook) -> Label:
    """Create the label shared by all tables written in one run."""
    return {
        "run_date": book.run_date.isoformat(),
        "rules": book.rules,
        "run_id": uuid4().hex,
    }


def publish(table: StoredTable, df: DataFrame, label: Label | None = None) -> DataFrame:
    """Overwrite ``table`` with ``df`` and return the stored rows."""
    table.replace(df, label)
    return table.read()


def store_ledger(book: LoanBook, mart: Mart, run: Label | None = None) -> None:
    """Overwrite the ledger and record the source checkpoint in its label."""
    checkpoint = LedgerCheckpoint.of_book(book)
    num_buckets = max(
        book.ledger_tasks, int(mart.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    mart.ledger.replace(
        book.ledger,
        {**(run or create_run_label(book)), **checkpoint.label},
        num_buckets,
    )


def store_roll(book: LoanBook, mart: Mart, run: Label | None = None) -> None:
    """Overwrite the roll and its underlying intervals, collecting control totals during the write."""
    run = run or create_run_label(book)
    last_day = book.calendar.last_day
    book = prepared(book)
    with mart.together() as draft:
        # Use one bucket per upstream task to write the intervals without a shuffle.
        draft.stretches.replace(
            closed_roll(book), {**run, "calendar": book.calendar.digest}, book.tasks
        )
        daily_rows = build_partitioned_roll(
            roll.to_monthly_intervals(carry.through(draft.stretches.read(), last_day)),
            book,
        )
        observed, get_totals = totals.observing(daily_rows, last_day)
        with bucket_by_bucket(mart.spark):
            draft.roll.replace(observed, run)
        draft.roll.relabel({**run, **get_totals()})


def build_partitioned_roll(monthly_intervals: DataFrame, book: LoanBook) -> DataFrame:
    """Expand full intervals, already split by month, into daily roll rows partitioned to match the output files.

    Each file holds one month for one shard of loans, ordered by loan. Only the intervals need sorting for this.
    A large book uses the intervals' existing partitions as shards, which avoids a shuffle. That would produce tiny
    files for a small book, so it is repartitioned by month instead.
    """
    monthly_intervals = with_storage_precision(monthly_intervals, book)
    if book.sources.loan_count >= MIN_LOANS_PER_FILE * book.tasks:
        return roll.to_daily_rows_by_month(
            monthly_intervals.repartition(book.tasks, "loan_id")
        )
    num_shards = ceil(book.tasks / MONTHS_PER_LOAN)
    month_offset = f"{month_index(MONTH_COLUMN)} % {MONTH_LANES}"
    partition_id = (
        f"int(pmod(xxhash64(loan_id), {num_shards}) * {MONTH_LANES} + {month_offset})"
    )
    return roll.to_daily_rows_by_month(
        monthly_intervals.repartitionById(MONTH_LANES * num_shards, expr(partition_id))
    )


def with_storage_precision(intervals: DataFrame, book: LoanBook) -> DataFrame:
    """Cast the roll's amounts to 18-digit decimals, which Parquet stores as integers, unless they could overflow."""
    if not book.has_small_turnover:
        return intervals
    return derive(
        intervals, **{column: cast_amount(column) for column in roll.ROLL_MONEY}
    )
