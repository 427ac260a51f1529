"""Data quality checks on the source feeds. Failures are quarantined for review, but the mart still reads every row."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import derive, project, union_by_name, summarize
from tallybook.functions.text import is_one_of, parse_date, parse_number
from tallybook.jobs.mart import Mart, publish
from tallybook.mart import change_log
from tallybook.operators.skew import count_copies
from tallybook.plans.book import LoanBook, Source
from tallybook.sources.calendar import Calendar
from tallybook.sources.tables import Sources


@dataclass(frozen=True)
class Feed:
    """A source table to validate, with the names of its date and amount columns."""

    table: str
    day: str
    amount: str

    def checks(self, calendar: Calendar) -> dict[str, str]:
        """Map each check name to a SQL expression counting how many of a row's ``copies`` fail it."""
        failure_conditions = {
            "null_loan": "loan_id IS NULL",
            "unknown_loan": "loan_id IS NOT NULL AND is_known IS NULL",
            "null_date": f"{self.day} IS NULL",
            "date_off_calendar": f"{self.day} IS NOT NULL AND NOT {calendar.contains(self.day)}",
            "negative_amount": f"{self.amount} < 0",
        }
        return {
            **{
                name: f"if({condition}, copies, 0)"
                for name, condition in failure_conditions.items()
            },
            "repeat": "copies - 1",
        }


FEEDS = (
    Feed("payment_transaction", "transaction_date", "principal"),
    Feed("other_transaction", "txn_date", "txn_amt"),
    Feed("disbursal_transaction", "disbursal_date", "disbursed_amt"),
    Feed("repayment_schedule", "due_date", "total_installment"),
)

NUMBER_FIELDS = (
    change_log.RATE_FIELD,
    change_log.CHARGE_OFF_PRINCIPAL_FIELD,
    change_log.CHARGE_OFF_INTEREST_FIELD,
    change_log.WAIVER_FIELD,
)


def source_validation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count failing rows per feed and check, and write those rows to ``source_quarantine``.

    Each failing row is stored as JSON, once per failed check, with its number of failing occurrences.
    A missing column or data type mismatch fails the job.
    """
    sources = LoanBook.of(spark, source).sources
    sources.verify([*(feed.table for feed in FEEDS), "loan_account", "calendar"])
    calendar = sources.calendar
    failures = union_by_name(
        *(_find_validation_failures(sources, feed, calendar) for feed in FEEDS)
    )
    quarantine = publish(Mart(spark, target).table("source_quarantine"), failures)

    row_counts = union_by_name(
        *(
            summarize(
                sources[feed.table],
                [],
                table_name=f"'{feed.table}'",
                total_rows="count(*)",
            )
            for feed in FEEDS
        )
    )
    check_names = ", ".join(f"'{name}'" for name in FEEDS[0].checks(calendar))
    all_checks = project(
        row_counts, "*", check_name=f"explode(array({check_names}))", bad_rows="0L"
    )
    return summarize(
        union_by_name(all_checks, quarantine),
        ["table_name", "check_name"],
        total_rows="max(total_rows)",
        bad_rows="sum(bad_rows)",
    )


def _find_validation_failures(
    sources: Sources, feed: Feed, calendar: Calendar
) -> DataFrame:
    df = sources[feed.table]
    checks = feed.checks(calendar)
    known_loans = project(sources["loan_account"], "loan_id", is_known="true")
    invalid_rows = (
        count_copies(df)
        .join(known_loans, "loan_id", "left")
        .where(f"greatest({', '.join(checks.values())}) > 0")
    )
    result_structs = ", ".join(
        f"struct('{name}' AS check_name, {bad_rows} AS bad_rows)"
        for name, bad_rows in checks.items()
    )
    record_json = f"to_json(struct({', '.join(df.columns)}), map('timeZone', 'UTC', 'ignoreNullFields', 'false'))"
    results = invalid_rows.selectExpr(
        f"'{feed.table}' AS table_name",
        f"inline(array({result_structs}))",
        f"{record_json} AS record",
    )
    return results.where("bad_rows > 0")


def history_value_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine and return change-log values that cannot be parsed as their expected number or date type."""
    history = LoanBook.of(spark, source).sources["account_history"]
    values = change_log.filter_field_edits(
        history, *NUMBER_FIELDS, change_log.CHARGE_OFF_DATE_FIELD
    ).selectExpr(
        "history_id",
        "loan_id",
        "field",
        f"""stack(2, 'oldvalue', if(field = '{change_log.RATE_FIELD}', oldvalue, NULL), 'newvalue', newvalue)
            AS (value_column, raw_value)""",
    )
    with_expected_type = derive(
        values, expected=f"if({is_one_of('field', *NUMBER_FIELDS)}, 'number', 'date')"
    )
    unparseable = with_expected_type.where(
        f"""raw_value IS NOT NULL
            AND if(expected = 'number', {parse_number("raw_value")} IS NULL, {parse_date("raw_value")} IS NULL)"""
    )
    failures = project(
        unparseable,
        "history_id",
        "value_column",
        "loan_id",
        "field",
        "raw_value",
        "expected",
    ).distinct()
    return publish(Mart(spark, target).table("history_value_quarantine"), failures)
