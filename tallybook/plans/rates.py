"""Intermediate stages of the rate history pipeline."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import derive, over, project
from tallybook.mart import change_log, rates
from tallybook.operators.ordering import number_rows
from tallybook.operators.skew import count_copies, repeat_rows
from tallybook.plans.book import LoanBook, Source


def rate_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return all rate edits, including redelivered duplicates, typed and numbered chronologically per loan."""
    edits = count_copies(
        change_log.rate_edits(LoanBook.of(spark, source).sources["account_history"])
    )
    numbered = number_rows(edits, ["loan_id"], change_log.EDIT_ORDER, weight="copies")
    return project(
        repeat_rows(
            project(
                numbered,
                "loan_id",
                "position",
                "chng_dt",
                "prev_int_rate",
                "curr_int_rate",
                "copies",
            )
        ),
        "loan_id",
        trans_number="int(position + copy_index)",
        system_dt="chng_dt",
        prev_int_rate="prev_int_rate",
        curr_int_rate="curr_int_rate",
    )


def net_rate_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return rate changes net of same-day corrections, at most one per loan and day, numbered by date."""
    changes = rates.net_changes(
        change_log.rate_edits(LoanBook.of(spark, source).sources["account_history"])
    )
    return derive(
        changes, trans_number=f"row_number() {over(['loan_id'], ['chng_dt'])}"
    )


def remaining_rate_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return rate changes not backdated from a due date, with a temporary-change flag and an effective date."""
    return rates.remaining_changes(LoanBook.of(spark, source).rate_changes)
