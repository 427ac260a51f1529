"""Build a double-entry general ledger journal from the loan ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.dates import date_literal, trunc_to_month
from tallybook.functions.frames import (
    CUMULATIVE_FRAME,
    derive,
    over,
    project,
    hint_sort_merge,
    summarize,
)
from tallybook.functions.money import total, sum_columns
from tallybook.jobs.mart import Mart, create_run_label, publish
from tallybook.jobs.nightly import LEDGER_SOURCES, load_validated_book
from tallybook.mart import dimension
from tallybook.plans.book import Source
from tallybook.sources.stored import MONTH_COLUMN

# Maps each ledger amount column to its (debit account, credit account).
ACCOUNTS = {
    "grs_disb_amt": ("PRINCIPAL", "FUNDING"),
    "prin_pmt": ("CASH", "PRINCIPAL"),
    "int_pmt": ("CASH", "INTEREST"),
    "prin_refi": ("FUNDING", "PRINCIPAL"),
    "int_refi": ("FUNDING", "INTEREST"),
    "prin_bal_adj": ("LOSSES", "PRINCIPAL"),
    "prin_chrg_off": ("LOSSES", "PRINCIPAL"),
    "prin_recovery_pmt": ("CASH", "LOSSES"),
    "int_recovery_pmt": ("CASH", "LOSSES"),
}


def general_ledger_journal(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the journal and return its daily debits, credits and running balance per legal entity and account.

    All loans are posted, including void and unknown ones. Ledger rows without a date cannot be posted and are
    quarantined in ``journal_set_aside`` for review.
    """
    book = load_validated_book(
        spark, source, [*LEDGER_SOURCES, "loan_account", "loan_lookup"]
    ).staging("ledger")
    mart = Mart(spark, target)
    run_label = create_run_label(book)
    mart.table("journal_set_aside").replace(
        book.ledger.where("loan_transaction_date IS NULL"), run_label
    )

    accounts = dimension.with_legal_entity(book.sources["loan_account"], book.lookup)
    ledger = hint_sort_merge(book.ledger.repartition(book.ledger_tasks, "loan_id"))
    ledger_with_entity = ledger.join(
        dimension.published(accounts, "loan_id", "legal_entity"), "loan_id", "left"
    )
    journal = mart.table("general_ledger_journal", dated_by="posting_dt")
    lines = publish(
        journal,
        build_journal_lines(ledger_with_entity, book.run_date, book.ledger_tasks),
        run_label,
    )

    account_key = ["legal_entity", "account"]
    daily_totals = summarize(
        lines, [*account_key, "posting_dt"], **sum_columns("debit_amt", "credit_amt")
    )
    return derive(
        daily_totals,
        balance=total(
            "debit_amt - credit_amt",
            over(account_key, ["posting_dt"], CUMULATIVE_FRAME),
        ),
    )


def build_journal_lines(
    ledger: DataFrame, run_date: date, num_partitions: int
) -> DataFrame:
    """Build a debit and a credit line per amount posted before ``run_date``. ``ledger`` must have ``legal_entity``.

    A reversed row keeps its original entry and gets an offsetting one on the reversal date, so closed days do not
    change. Postings are evenly range-partitioned by month and loan before being exploded into lines.
    """
    entry = "struct(loan_transaction_date AS posting_dt, false AS is_reversal)"
    reversal = "struct(greatest(loan_transaction_date, loan_reversal_date) AS posting_dt, true AS is_reversal)"
    postings_sql = (
        f"inline(if(revs_flag = 1, array({entry}, {reversal}), array({entry})))"
    )
    postings = project(
        ledger.where("loan_transaction_date IS NOT NULL"), "*", postings_sql
    )
    due_postings = derive(
        postings.where(f"posting_dt < {date_literal(run_date)}"),
        **{MONTH_COLUMN: trunc_to_month("posting_dt")},
    )

    line_structs = ", ".join(
        f"struct('{amount}' AS movement, '{account}' AS account, {sign}if(is_reversal, -{amount}, {amount}) AS net)"
        for amount, accounts in ACCOUNTS.items()
        for account, sign in zip(accounts, "+-")
    )
    posting_columns = (
        "legal_entity",
        "loan_id",
        "loan_transaction_date",
        "posting_dt",
        "is_reversal",
        MONTH_COLUMN,
    )
    partitioned = due_postings.repartitionByRange(
        num_partitions, MONTH_COLUMN, "loan_id"
    )
    lines = project(
        partitioned, *posting_columns, f"inline(array({line_structs}))"
    ).where("net != 0")
    return derive(
        lines, debit_amt="greatest(net, 0)", credit_amt="greatest(-net, 0)"
    ).drop("net")
