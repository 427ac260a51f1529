"""Audit checks on individual postings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import derive, project, union_by_name, summarize
from tallybook.functions.money import total
from tallybook.mart import ledger
from tallybook.operators.ordering import id_block, number_rows, with_previous_row
from tallybook.plans.book import LoanBook, Source


def duplicate_payment_postings(
    spark: SparkSession, source: Source, within_days: int = 2
) -> DataFrame:
    """Return payments that repeat the same loan and amounts within ``within_days``, each with the previous match."""
    match_keys = ["loan_id", "principal", "interest"]
    valid_payments = (
        LoanBook.of(spark, source)
        .sources["payment_transaction"]
        .where(
            "loan_id IS NOT NULL AND transaction_date IS NOT NULL AND reversed IS NOT TRUE"
        )
    )
    payments_with_previous = with_previous_row(
        project(
            valid_payments, *match_keys, "transaction_date", "payment_id"
        ).distinct(),
        match_keys,
        order=["transaction_date", "payment_id"],
        block=["transaction_date", id_block("payment_id")],
    )
    return project(
        payments_with_previous,
        "payment_id",
        "previous.payment_id AS earlier_payment_id",
        "loan_id",
        "transaction_date",
        "principal",
        "interest",
        days_apart="datediff(transaction_date, previous.transaction_date)",
    ).where(f"days_apart <= {within_days}")


def principal_add_disbursal_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match principal additions one-to-one to disbursals; a null match means the ledger is missing the amount.

    Additions and disbursals with the same loan, date and amount are paired in ID order.
    """
    sources = LoanBook.of(spark, source).sources
    match_keys = ["loan_id", "txn_date", "txn_amt"]
    additions = sources["other_transaction"].where(
        f"txn_type = '{ledger.PRINCIPAL_ADDITION}' AND reversed IS NOT TRUE"
    )
    disbursals = project(
        ledger.filter_cleared_disbursals(sources["disbursal_transaction"]),
        "loan_id",
        txn_date="disbursal_date",
        txn_amt="disbursed_amt",
        id="disbursal_id",
        is_payout="true",
    )
    postings = union_by_name(
        project(additions, *match_keys, id="txn_id", is_payout="false"),
        disbursals.dropna(),
    )
    distinct_postings = project(
        postings, "id", "is_payout", posting=f"struct({', '.join(match_keys)})"
    ).distinct()
    pairs = summarize(
        number_rows(distinct_postings, ["posting", "is_payout"], ["id"]),
        ["posting", "position"],
        txn_id="max(if(is_payout, NULL, id))",
        disbursal_id="max(if(is_payout, id, NULL))",
    )
    return project(
        pairs.where("txn_id IS NOT NULL"), "txn_id", "posting.*", "disbursal_id"
    )


def charge_off_overcounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return loans whose logged charge-off is counted more than once in the ledger, with the overstated amounts.

    The valid charge-off has the most recently logged date. Duplicate entries, additional bankruptcy filings and
    dates that were later corrected all add extra rows, which a book with ``single_charge_offs`` excludes.
    """
    events = replace(
        LoanBook.of(spark, source), single_charge_offs=False
    ).servicing_events
    return summarize(
        derive(events, extra="copies - true_copies").where("extra > 0"),
        ["loan_id"],
        extra_rows="sum(extra)",
        prin_overstated=total("prin_chrg_off * extra"),
        int_overstated=total("int_chrg_off * extra"),
    )
