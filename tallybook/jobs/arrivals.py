"""Source checkpoints for the stored ledger, and detection of changes since the last checkpoint."""

from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.dates import timestamp_literal
from tallybook.functions.digests import checksum, row_hash
from tallybook.functions.frames import project, union_by_name, summarize
from tallybook.functions.money import sum_columns
from tallybook.mart import change_log, ledger
from tallybook.operators.sieve import apply_bloom_filter
from tallybook.plans.book import LoanBook, Source
from tallybook.sources.scratch import materialize
from tallybook.sources.stored import Label, StoredTable
from tallybook.sources.tables import TIMESTAMP_COLUMNS

PAYMENTS = "payment_transaction"
PAYOUTS = "disbursal_transaction"
OTHER = "other_transaction"
LOG = "account_history"
LEDGER_SOURCES = (PAYMENTS, PAYOUTS, OTHER, LOG)
LOAN_DAY_KEY = ("loan_id", "loan_transaction_date")


class UnsafeIncrementalRunError(Exception):
    """Raised when an incremental run would not produce the same result as a full rebuild."""


@dataclass(frozen=True)
class LedgerCheckpoint:
    """Checkpoint stored with a ledger: the run's ``cutoff``, its ``rules``, and a high-water mark per source.

    Each mark is the latest timestamp actually present in the source before the cutoff, in epoch seconds, so later
    runs pick up rows from a lagging replica. Clearing or reversing a payout does not update any timestamp, so
    ``payout_checksum`` detects changes to payouts created before the cutoff.
    """

    cutoff: str
    rules: dict[str, bool]
    marks: dict[str, int | None]
    payout_checksum: int

    @classmethod
    def of_book(cls, book: LoanBook) -> Self:
        """Compute the checkpoint for a full build. Call this first so that rows arriving mid-build are reprocessed."""
        return _compute_checkpoint(book, _get_unfiltered_sources(book), book.cutoff)[0]

    @classmethod
    def of_table(cls, table: StoredTable) -> Self:
        """Load the checkpoint from a stored ledger's label."""
        if "progress" not in (table.label or {}):
            raise UnsafeIncrementalRunError(
                f"{table.name} does not say how far it has read its sources; rebuild it"
            )
        return cls(**table.label["progress"])

    @property
    def label(self) -> Label:
        """The checkpoint serialized as a table label entry."""
        return {"progress": asdict(self)}

    def check(self, book: LoanBook) -> None:
        """Raise `UnsafeIncrementalRunError` if ``book`` has different ledger rules or an earlier cutoff."""
        if book.ledger_rules != self.rules:
            raise UnsafeIncrementalRunError(
                f"The ledger was built with {self.rules}, not {book.ledger_rules}; rebuild it"
            )
        if book.cutoff < datetime.fromisoformat(self.cutoff):
            raise UnsafeIncrementalRunError(
                f"The ledger has reached {self.cutoff} and cannot go back to {book.cutoff.isoformat()}"
            )

    def rewound(self, since: datetime) -> Self:
        """Return a copy with all marks capped at ``since``, to pick up late-arriving rows with older timestamps."""
        if since > datetime.fromisoformat(self.cutoff):
            raise UnsafeIncrementalRunError(
                f"The ledger has only reached {self.cutoff}, so {since.isoformat()} would leave a gap"
            )
        since_seconds = int(since.timestamp())
        return replace(
            self,
            marks={
                table: mark and min(mark, since_seconds)
                for table, mark in self.marks.items()
            },
        )


def detect_changes(
    book: LoanBook, ledger_table: StoredTable, progress: LedgerCheckpoint
) -> tuple[DataFrame, LedgerCheckpoint]:
    """Return the loans and dates that changed since ``progress``, and the checkpoint to store after merging them.

    A new payment or a payout affects a single day. Any other change sets ``is_whole`` and affects the entire loan,
    because a later charge-off supersedes an earlier one and an edited payment may have changed date.
    """
    since = {
        table: datetime.fromtimestamp(mark, UTC)
        for table, mark in progress.marks.items()
        if mark is not None
    }
    new_rows = {
        table: book.sources.arrivals(table, since.get(table))
        for table in LEDGER_SOURCES
    }
    new_rows[LOG] = change_log.filter_field_edits(
        new_rows[LOG], *change_log.LEDGER_FIELDS
    )
    previous_cutoff = datetime.fromisoformat(progress.cutoff)
    checkpoint, recomputed_checksum = _compute_checkpoint(
        book, new_rows | {PAYOUTS: book.sources[PAYOUTS]}, previous_cutoff
    )
    marks = {
        table: progress.marks[table] if mark is None else mark
        for table, mark in checkpoint.marks.items()
    }

    is_edit = "modified_ts > createddate"
    changed_keys = [
        project(
            new_rows[PAYMENTS],
            "loan_id",
            loan_transaction_date="transaction_date",
            is_whole=is_edit,
        ),
        project(new_rows[PAYOUTS], "loan_id", loan_transaction_date="disbursal_date"),
        *(
            project(new_rows[table], "loan_id", is_whole="true")
            for table in (OTHER, LOG)
        ),
    ]
    if recomputed_checksum != progress.payout_checksum:
        changed_keys.append(
            _find_changed_payouts(
                ledger.disbursal_entries(book.sources[PAYOUTS]), ledger_table.read()
            )
        )
    return union_by_name(*changed_keys).distinct(), replace(checkpoint, marks=marks)


def source_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ledger source's high-water mark, its lag behind the cutoff, and its row count from the cutoff on."""
    book = LoanBook.of(spark, source)
    lag = f"unix_seconds({timestamp_literal(book.cutoff)}) - mark"
    marks = _compute_high_water_marks(
        _get_unfiltered_sources(book), book.cutoff, book.cutoff
    )
    return project(
        marks,
        "table_name",
        "timestamp_seconds(mark) AS mark_ts",
        f"{lag} AS lag_seconds",
        "rows_ahead",
    )


def _get_unfiltered_sources(book: LoanBook) -> dict[str, DataFrame]:
    sources = {table: book.sources[table] for table in (PAYMENTS, PAYOUTS, OTHER)}
    return sources | {
        LOG: change_log.filter_field_edits(book.edits, *change_log.LEDGER_FIELDS)
    }


def _compute_checkpoint(
    book: LoanBook, rows: dict[str, DataFrame], previous_cutoff: datetime
) -> tuple[LedgerCheckpoint, int]:
    """Return the checkpoint for ``rows`` and the current checksum of payouts created before ``previous_cutoff``."""
    stats = {
        row.table_name: row
        for row in _compute_high_water_marks(
            rows, book.cutoff, previous_cutoff
        ).collect()
    }
    marks = {table: row.mark for table, row in stats.items()}
    return (
        LedgerCheckpoint(
            book.cutoff.isoformat(), book.ledger_rules, marks, stats[PAYOUTS].now
        ),
        stats[PAYOUTS].earlier,
    )


def _compute_high_water_marks(
    rows: dict[str, DataFrame], cutoff: datetime, previous_cutoff: datetime
) -> DataFrame:
    def build_payout_checksum(created_before: datetime) -> str:
        payout_hash = row_hash(
            "loan_id",
            "disbursal_date",
            "disbursed_amt",
            "financed_amt",
            "cleared",
            "reversed",
        )
        return checksum(
            f"if(createddate < {timestamp_literal(created_before)}, {payout_hash}, NULL)"
        )

    def summarize_source(table: str) -> DataFrame:
        ts_columns = [
            column for column in TIMESTAMP_COLUMNS if column in rows[table].columns
        ]
        cutoff_sql = timestamp_literal(cutoff)
        before_cutoff = ", ".join(
            f"if({column} < {cutoff_sql}, {column}, NULL)" for column in ts_columns
        )
        return summarize(
            rows[table],
            [],
            table_name=f"'{table}'",
            mark=f"unix_seconds(max(greatest(NULL, {before_cutoff})))",
            rows_ahead=f"count_if(greatest(NULL, {', '.join(ts_columns)}) >= {cutoff_sql})",
            **(
                {
                    "now": build_payout_checksum(cutoff),
                    "earlier": build_payout_checksum(previous_cutoff),
                }
                if table == PAYOUTS
                else {}
            ),
        )

    return union_by_name(*map(summarize_source, rows))


def _find_changed_payouts(payouts: DataFrame, stored_ledger: DataFrame) -> DataFrame:
    """Return the loans and dates whose payout amounts differ from the stored ledger.

    A daily checksum, weighted by a hash of the loan ID, narrows down the days that need a per-loan comparison.
    """
    amounts = ("grs_disb_amt", "net_disb_amt")
    any_nonzero = " OR ".join(f"{amount} != 0" for amount in amounts)
    signed_amounts = union_by_name(
        project(payouts, *LOAN_DAY_KEY, *amounts),
        project(
            stored_ledger.where(any_nonzero),
            *LOAN_DAY_KEY,
            **{amount: f"-{amount}" for amount in amounts},
        ),
    )
    daily_checksums = summarize(
        signed_amounts,
        LOAN_DAY_KEY[1:],
        **{amount: f"sum({amount} * (hash(loan_id) | 1))" for amount in amounts},
    )
    candidates = apply_bloom_filter(
        signed_amounts,
        materialize(daily_checksums.where(any_nonzero).drop(*amounts), "payout_days"),
    )
    return (
        summarize(candidates, LOAN_DAY_KEY, **sum_columns(*amounts))
        .where(any_nonzero)
        .drop(*amounts)
    )
