"""Detect accounts with unusually high activity."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import derive, summarize
from tallybook.functions.text import is_one_of
from tallybook.operators.skew import find_hot_keys
from tallybook.plans.book import LoanBook, Source


def approx_busiest_accounts(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Return accounts with at least ``share`` of all change log rows, e.g. from a runaway sync job.

    A frequent-items sketch yields at most ``2 / share`` candidates with no false negatives. Only the
    candidates are counted, so rows for other accounts are never shuffled.
    """
    edits = LoanBook.of(spark, source).sources["account_history"].select("loan_id")
    candidate_edits = edits.where(
        is_one_of("loan_id", *find_hot_keys(edits, "loan_id", share / 2))
    )
    edit_counts = derive(
        summarize(candidate_edits, ["loan_id"], edit_count="count(*)"),
        total_rows=f"{edits.count()}L",
    )
    return edit_counts.where(f"edit_count >= total_rows * {share}")
