"""Queries for the loan dimension and its components."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import project
from tallybook.mart import dimension
from tallybook.plans.book import LoanBook, Source


def build_loan_dimension(
    spark: SparkSession, source: Source, run_date: date | None = None
) -> DataFrame:
    """Build the 28-column dimension for loans from the five years before ``run_date``."""
    book = LoanBook.of(spark, source, run_date)
    return (
        book.with_risk(book.accounts)
        .transform(dimension.with_legal_entity, book.lookup)
        .transform(dimension.with_subtype, book.lookup)
        .transform(dimension.with_customer, book.sources["contact"])
        .transform(dimension.published)
    )


def loan_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the subtype and balance-sheet type of every loan, regardless of age and including voided loans."""
    book = LoanBook.of(spark, source)
    loans = book.with_bs_type(book.with_application(book.sources["loan_account"]))
    return dimension.published(
        dimension.with_subtype(loans, book.lookup),
        "loan_id",
        "loan_type_sub",
        "bs_type",
    )


def loan_risk_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Return the application credit score and risk segment of every loan."""
    book = LoanBook.of(spark, source)
    loans = book.with_risk(book.sources["loan_account"])
    return dimension.published(loans, "loan_id", "app_credit_score", "app_risk_segment")


def latest_account_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest full account snapshot, which supplies the closing dates for the roll-forward."""
    return LoanBook.of(spark, source).sources.latest_snapshot


def loan_maturities(spark: SparkSession, source: Source) -> DataFrame:
    """Return each loan's original maturity date, plus its maturity, closing date and rate from the latest snapshot."""
    sources = LoanBook.of(spark, source).sources
    accounts = dimension.with_maturity(
        sources["loan_account"], sources["amortization_schedule"]
    )
    return project(
        accounts.join(sources.latest_snapshot, "loan_id", "left"),
        "loan_id",
        "loan_maturity_date_orig",
        loan_maturity_date_current="maturity_date_current",
        loan_closed_dt="closed_date",
        loan_interest_rate="interest_rate",
    )
