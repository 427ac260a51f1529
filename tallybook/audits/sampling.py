"""Deterministic samples that an auditor can reproduce independently."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import project
from tallybook.functions.text import quoted
from tallybook.operators.ordering import number_rows
from tallybook.plans.book import LoanBook, Source


def audit_loan_sample(
    spark: SparkSession, source: Source, seed: str = "audit-2024:", one_in: int = 50
) -> DataFrame:
    """Sample one in ``one_in`` loans, rounded up, stratified by balance-sheet type and risk segment.

    Loans are ranked by the SHA-256 hash of ``seed`` concatenated with the loan ID. The hash prefix splits each
    stratum into 4,096 uniform blocks, and only blocks that overlap the sample are sorted.
    """
    book = LoanBook.of(spark, source)
    strata_cols = ["bs_type", "app_risk_segment"]
    loans = project(
        book.with_risk(book.accounts),
        "loan_id",
        *strata_cols,
        ticket=f"sha2({quoted(seed)} || loan_id, 256)",
    )
    sample_size = f"(group_size + {one_in - 1}) DIV {one_in}"
    sample = number_rows(
        loans, strata_cols, ["ticket"], block="left(ticket, 3)", limit=sample_size
    )
    return project(
        sample,
        "loan_id",
        *strata_cols,
        draw_number="int(position)",
        stratum_size="group_size",
        sample_size=sample_size,
    )
