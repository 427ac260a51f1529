"""Streaming jobs on payments and disbursals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import derive, project, union_by_name, summarize
from tallybook.functions.money import cast_total, total, sum_columns
from tallybook.mart import dimension, ledger
from tallybook.operators.sieve import apply_bloom_filter
from tallybook.operators.skew import find_hot_keys, salted_join
from tallybook.sources.scratch import materialize
from tallybook.sources.stored import Label, StoredTable
from tallybook.streaming.job import StreamJob, held

FUNDING_WINDOW_DAYS = 3
HOT_LOAN_SHARE = 0.02

# Salt buckets for each loan and day's disbursals in the join state. Must not change for an existing workspace.
FUNDING_SALTS = 16


def stream_payment_ledger(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Maintain the payment side of the daily ledger. As in the nightly ledger, rows are not deduplicated."""
    job = StreamJob(spark, source_dir, workspace)
    payments = ledger.split_payments(job.feed("payment_transaction"))
    daily_totals = summarize(
        payments,
        ledger.LEDGER_KEY,
        **sum_columns(*ledger.PAYMENT_AMOUNTS),
        row_count="count(*)",
    )
    return job.upsert(daily_totals, job.table("payment_ledger", *ledger.LEDGER_KEY))


def stream_principal_positions(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Maintain each loan's disbursed and repaid principal, deduplicating redelivered rows."""
    job = StreamJob(spark, source_dir, workspace)
    disbursals = project(
        ledger.filter_cleared_disbursals(job.feed("disbursal_transaction")),
        "disbursal_id",
        "loan_id",
        "disbursed_amt",
    )
    repayments = job.feed("payment_transaction").where(
        "NOT recovery AND reversed IS NOT TRUE"
    )
    movements = union_by_name(
        disbursals, project(repayments, "payment_id", "loan_id", "principal")
    ).where("loan_id IS NOT NULL")
    positions = summarize(
        movements.dropDuplicates(["disbursal_id", "payment_id"]),
        ["loan_id"],
        disbursed_amt=total("disbursed_amt"),
        repaid_amt=total("principal"),
        net_principal=cast_total(f"{total('disbursed_amt')} - {total('principal')}"),
        movement_count="count(*)",
    )
    return job.upsert(positions, job.table("principal_positions", "loan_id"))


def stream_rolling_collections(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Maintain collections and reversals per bank over seven-day sliding windows starting daily at midnight UTC."""
    job = StreamJob(spark, source_dir, workspace)
    windows = job.table("rolling_collections", "window_start", "originating_bank")
    accounts = dimension.with_bank(
        job.sources["loan_account"], job.sources.lookup("loan_lookup")
    )
    banks = materialize(accounts.select("loan_id", "originating_bank"), "banks")
    payments = project(
        job.feed("payment_transaction"),
        "payment_id",
        "loan_id",
        "createddate",
        payment_count="1",
        reversed_count="int(reversed IS TRUE)",
        collected_amt="if(reversed, NULL, coalesce(principal, 0) + coalesce(interest, 0))",
    )
    job.apply(
        payments.dropDuplicates(["payment_id"]),
        partial(_upsert_collection_windows, windows, banks),
        marks=windows,
    )
    return windows.read()


def _upsert_collection_windows(
    windows: StoredTable, banks: DataFrame, payments: DataFrame, label: Label
) -> None:
    """Merge a micro-batch of new payments into the stored window totals.

    Payments are pre-aggregated by loan and day before the join, and by bank and day before being expanded
    into seven windows, so hot loans skew neither step. ``banks`` is pre-filtered to the batch's loans.
    The target table is small, with one row per bank and day.
    """
    aggregations = {
        "payment_count": "sum(payment_count)",
        "reversed_count": "sum(reversed_count)",
        **sum_columns("collected_amt"),
    }
    with held(
        summarize(
            payments,
            ["loan_id", "window(createddate, '1 day').start AS day"],
            **aggregations,
        )
    ) as loan_days:
        enriched = loan_days.join(
            apply_bloom_filter(banks, loan_days.select("loan_id")), "loan_id", "left"
        )
        bank_days = summarize(enriched, ["originating_bank", "day"], **aggregations)
        windowed = derive(
            bank_days,
            window_start="window(day, '7 days', '1 day').start",
            is_new="true",
        )
        existing = [windows.read()] if windows.exists() else []
        merged = summarize(
            union_by_name(windowed, *existing),
            windows.key,
            **aggregations,
            is_new="max(is_new)",
        )
        windows.merge(merged.where("is_new").drop("is_new"), label)


def stream_refinance_funding_match(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Match each refinance payoff to the new loan's disbursals within three days, regardless of arrival order."""
    job = StreamJob(spark, source_dir, workspace)
    payoffs = project(
        ledger.refinance_payoffs(job.feed("payment_transaction")),
        "payment_id",
        "prin_refi",
        "loan_transaction_date",
        old_loan_id="loan_id",
        loan_name="refi_loan_name",
    )
    disbursals = ledger.filter_cleared_disbursals(job.feed("disbursal_transaction"))
    fundings = salted_join(
        project(
            disbursals, "disbursal_id", "loan_id", "disbursal_date", "disbursed_amt"
        ).dropDuplicates(["disbursal_id"]),
        project(job.sources["loan_account"], "loan_id", "loan_name"),
        "loan_id",
        hot_keys=find_hot_keys(
            job.sources["disbursal_transaction"], "loan_id", HOT_LOAN_SHARE
        ),
        spread_by="disbursal_id",
    )
    return job.append(
        join_payoffs_to_fundings(payoffs.dropDuplicates(["payment_id"]), fundings),
        "refinance_funding_matches",
    )


def join_payoffs_to_fundings(payoffs: DataFrame, fundings: DataFrame) -> DataFrame:
    """Equi-join on loan, date and salt, replicating each payoff for every day in its window and every salt."""
    exploded_payoffs = (
        payoffs.selectExpr(
            "*",
            f"explode(sequence(-{FUNDING_WINDOW_DAYS}, {FUNDING_WINDOW_DAYS})) AS days_apart",
        )
        .selectExpr("*", f"explode(sequence(0L, {FUNDING_SALTS - 1})) AS salt")
        .transform(derive, disbursal_date="loan_transaction_date + days_apart")
    )
    salted_fundings = derive(
        fundings, salt=f"pmod(xxhash64(disbursal_id), {FUNDING_SALTS})"
    )
    return project(
        exploded_payoffs.join(salted_fundings, ["loan_name", "disbursal_date", "salt"]),
        "payment_id",
        "disbursal_id",
        "old_loan_id",
        "loan_id AS new_loan_id",
        "days_apart",
        "prin_refi",
        "disbursed_amt",
    )
