"""Tests for bucket and date partition pruning. Files are temporarily corrupted to prove they are not read."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest

from tallybook import CatalogSources, LoanBook
from tallybook.jobs.layout import lay_out_sources
from tallybook.mart import change_log
from tallybook.sources import buckets
from tests.books import BookBuilder
from tests.expected import Expected, assert_same_rows

LAST_RUN_DATE = date(2024, 6, 30)


@contextmanager
def readable_only(folder: Path | str, *patterns: str) -> Iterator[None]:
    readable_paths = {
        path for pattern in patterns for path in Path(folder).glob(pattern)
    }
    backups = {
        path: path.read_bytes()
        for path in set(Path(folder).rglob("part-*.parquet")) - readable_paths
    }
    assert readable_paths and backups
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in backups.items():
            path.write_bytes(content)


def get_bucket_file_glob(spark, loan_id: str) -> str:
    (bucket,) = spark.sql(f"SELECT pmod(hash('{loan_id}'), 8)").first()
    return f"*/*_{bucket:05d}.*"


@pytest.fixture(scope="module")
def flat(tmp_path_factory) -> str:
    """Write unpartitioned source tables and return their directory.

    The latest nightly batch has three payments for one loan: one in June, one backdated to March and one undated.
    """
    book = BookBuilder()
    for index in range(60):
        book.loan(f"L{index}", "2024-01-10")
        book.add("snapshot_loan_account", loan_id=f"L{index}", snapshot_dt="2024-05-31")
        book.edit(f"L{index}", "2024-06-30", "Notes__c", "called")
        for day in ("02-15", "03-15", "04-15", "05-15", "06-15", "06-29"):
            book.payment(f"L{index}", f"2024-{day}", 10)
    for day in ("2024-06-30", "2024-03-15", None):
        book.payment("L7", day, 5, createddate="2024-06-30", modified_ts="2024-06-30")
    # The previous batch's latest rows fall exactly on the high-water marks, so they are reprocessed.
    book.payment(
        "L7",
        "2024-06-29",
        1,
        createddate="2024-06-29 12:00",
        modified_ts="2024-06-29 12:00",
    )
    book.payout("L7", "2024-06-29", 1)
    book.edit("waived", "2024-06-20", change_log.WAIVER_FIELD, "3")
    return book.write(tmp_path_factory.mktemp("flat"))


@pytest.fixture(scope="module")
def dated(spark, flat, tmp_path_factory) -> LoanBook:
    partitioned_dir = tmp_path_factory.mktemp("dated")
    lay_out_sources(spark, flat, partitioned_dir)
    return LoanBook.of(spark, str(partitioned_dir))


def test_latest_snapshot_prunes_partitions_for_file_and_catalog_sources(
    spark, flat, dated
):
    snapshot_dir = dated.sources.path("snapshot_loan_account")
    Path(snapshot_dir, "snapshot_dt=2024-07-01").mkdir()
    spark.sql("CREATE SCHEMA dated")
    spark.catalog.createTable("dated.snapshot_loan_account", snapshot_dir, "parquet")
    spark.catalog.recoverPartitions("dated.snapshot_loan_account")
    with readable_only(snapshot_dir, "snapshot_dt=2024-06-30/*"):
        for sources in (dated.sources, CatalogSources(spark, "dated")):
            assert_same_rows(
                sources.latest_snapshot, Expected(flat)["latest_account_snapshot"]
            )
    with readable_only(snapshot_dir, "snapshot_dt=2024-05-31/*"):
        assert dated.as_run_on(
            LAST_RUN_DATE
        ).sources.latest_snapshot.first().snapshot_dt == date(2024, 5, 31)
