"""Export the month-end loan tape: loan-level files for each legal entity, with control totals for reconciliation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.dates import date_literal, calendar_months_between
from tallybook.functions.frames import derive, case_when, project, summarize
from tallybook.functions.money import total
from tallybook.jobs.mart import Mart
from tallybook.jobs.nightly import ROLL_SOURCES, load_validated_book
from tallybook.mart import dimension, roll
from tallybook.plans.book import LoanBook, Source
from tallybook.plans.dimension import loan_maturities
from tallybook.reports.aging import AGING_BUCKET_EXPR
from tallybook.sources.csv_files import CSV_OPTIONS, csv_reader
from tallybook.sources.scratch import materialize
from tallybook.sources.versions import VersionLog

TAPE_SOURCES = (
    *ROLL_SOURCES,
    "loan_application",
    "loan_lookup",
    "amortization_schedule",
)
HISTORY_MONTHS = 24

# Single-character code for each aging bucket in the payment history string.
HISTORY_CODES = {
    "ACTIVE": "0",
    "1-30": "1",
    "31-60": "2",
    "61-90": "3",
    "91+": "4",
    "WRITTEN OFF": "W",
    "REFINANCED": "R",
    "PAID OFF": "P",
}

# A filesystem-safe directory name that avoids collisions between null, empty and similar entity names.
RECIPIENT_SQL = """coalesce(
    'entity-' || regexp_replace(legal_entity, '[^A-Za-z0-9]+', '_') || '-' || left(sha2(legal_entity, 256), 12),
    'unassigned'
)"""


def build_loan_tape(book: LoanBook, cutoff: date) -> DataFrame:
    """Return the terms, position and payment history of each loan in the roll on the month-end ``cutoff``."""
    if (cutoff + timedelta(days=1)).day != 1:
        raise ValueError(f"A tape is cut at a month-end, which {cutoff} is not")
    book = book.staging("loans", "bookings")
    cutoff_sql = date_literal(cutoff)
    # Evaluate each interval on its last day, when days past due is highest.
    intervals = derive(
        roll.to_monthly_intervals(book.roll.where(f"from_dt <= {cutoff_sql}")).where(
            f"month_start <= {cutoff_sql}"
        ),
        passes_30=f"31 BETWEEN dpd AND {roll.last_day_value('dpd')}",
        dpd=roll.last_day_value("dpd"),
    )
    history_code = case_when(
        (f"{AGING_BUCKET_EXPR} = '{bucket}'", f"'{code}'")
        for bucket, code in HISTORY_CODES.items()
    )
    month_end_entry = f"if(to_dt = last_day(month_start), struct({calendar_months_between('month_start', cutoff_sql)}, {history_code}), NULL)"
    position_columns = ["status", "dpd", "curr_int_rate", "prin_end_bal"]
    histories = summarize(
        intervals,
        ["loan_id"],
        **{
            column: f"max(if(to_dt = {cutoff_sql}, {column}, NULL))"
            for column in position_columns
        },
        max_dpd="max(dpd)",
        times_over_30="count_if(passes_30)",
        codes=f"map_from_entries(collect_list({month_end_entry}))",
    )
    is_payment = (
        f"counted AND prin_pmt + int_pmt > 0 AND loan_transaction_date <= {cutoff_sql}"
    )
    last_payments = book.lives(
        last_pmt_dt=f"max(if({is_payment}, loan_transaction_date, NULL))"
    ).select("loan_id", "last_pmt_dt")
    terms = dimension.published(
        dimension.with_legal_entity(book.with_risk(book.accounts), book.lookup),
        *(
            "loan_id",
            "loan_name",
            "legal_entity",
            "loan_start_dt",
            "orig_loan_amt",
            "app_risk_segment",
        ),
    )
    maturities = loan_maturities(book.sources.spark, book).select(
        "loan_id", "loan_maturity_date_orig"
    )
    loans = (
        histories.where("status IS NOT NULL")
        .join(last_payments, "loan_id")
        .join(terms, "loan_id")
    )
    return project(
        loans.join(maturities, "loan_id"),
        *(
            "loan_id",
            "loan_name",
            "legal_entity",
            "loan_start_dt",
            "loan_maturity_date_orig",
            "orig_loan_amt",
        ),
        *(
            "app_risk_segment",
            *position_columns,
            "max_dpd",
            "times_over_30",
            "last_pmt_dt",
        ),
        pay_history=f"array_join(transform(sequence(0, {HISTORY_MONTHS - 1}), back -> codes[back]), '', '-')",
    )


def loan_tape_export(
    spark: SparkSession,
    source: Source,
    cutoff: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Export the tape and control totals as CSV files per legal entity, and return the tape rows read back.

    ``cutoff`` defaults to the last month-end before the roll's last day, when in-progress instalments count as
    missed. A delivery replaces any previous one for the same cutoff, but only after its files reconcile with
    the control totals.
    """
    book = load_validated_book(spark, source, TAPE_SOURCES)
    cutoff = cutoff or (book.run_date - timedelta(days=1)).replace(day=1) - timedelta(
        days=1
    )
    tape = materialize(
        derive(build_loan_tape(book, cutoff), recipient=RECIPIENT_SQL), "loan_tape"
    )

    path = _get_deliveries_root(Mart(spark, target), cutoff)
    versions = VersionLog(spark, path)
    previous_version = versions.current()
    folder = versions.new_layer()
    outputs = {"tape": tape, "control_totals": _compute_control_totals(tape)}
    for name, df in outputs.items():
        writer = df.hint("rebalance", "recipient").write.partitionBy("recipient")
        writer.options(**CSV_OPTIONS).csv(f"{path}/{folder}/{name}")
    exported_tape, totals = (
        csv_reader(spark, df.schema).csv(f"{path}/{folder}/{name}")
        for name, df in outputs.items()
    )
    if not totals.exceptAll(_compute_control_totals(exported_tape)).isEmpty():
        raise RuntimeError(
            f"The files in {path}/{folder} do not add up to their control totals"
        )
    versions.publish(previous_version, folder=folder)
    return exported_tape.drop("recipient")


def get_delivery_path(mart: Mart, cutoff: date) -> str:
    """Return the path holding the current ``tape`` and ``control_totals`` for ``cutoff``, partitioned by recipient."""
    path = _get_deliveries_root(mart, cutoff)
    folder = VersionLog(mart.spark, path).current().get("folder")
    if not folder:
        raise FileNotFoundError(f"No tape has been delivered to {path}")
    return f"{path}/{folder}"


def _get_deliveries_root(mart: Mart, cutoff: date) -> str:
    return f"{mart.target}/loan_tape_{cutoff:%Y_%m}"


def _compute_control_totals(tape: DataFrame) -> DataFrame:
    totals = summarize(
        tape,
        ["legal_entity", "recipient"],
        loan_count="count(*)",
        prin_end_bal=total("prin_end_bal"),
    )
    return totals.select("legal_entity", "loan_count", "prin_end_bal", "recipient")
