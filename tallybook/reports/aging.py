"""Delinquency aging, roll rate and loan outcome reports."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.dates import trunc_to_month
from tallybook.functions.frames import derive, case_when, over, project, summarize
from tallybook.functions.money import total
from tallybook.mart import dimension, endings, roll
from tallybook.operators.intervals import number_islands
from tallybook.operators.ordering import top_n_per_group
from tallybook.operators.stretches import DAY_COUNT
from tallybook.plans.book import LoanBook, Source

AGING_BUCKET_EXPR = case_when(
    [
        ("status != 'PAST DUE'", "status"),
        ("dpd <= 30", "'1-30'"),
        ("dpd <= 60", "'31-60'"),
        ("dpd <= 90", "'61-90'"),
    ],
    "'91+'",
)

OUTCOMES = {
    "p_written_off": "WRITTEN OFF",
    "p_refinanced": "REFINANCED",
    "p_paid_off": "PAID OFF",
}
OUTCOME_PROBABILITY_SCHEMA = pa.schema(
    {
        "from_bucket": pa.string(),
        "months_ahead": pa.int32(),
        **dict.fromkeys(OUTCOMES, pa.float64()),
    }
)


def _month_end_aging_buckets(book: LoanBook) -> DataFrame:
    intervals = project(
        book.stretches(status=True),
        "loan_id",
        "from_dt",
        "to_dt",
        "status",
        "dpd",
        "prin_end_bal",
    )
    return project(
        roll.month_end_snapshots(intervals),
        "loan_id",
        "status",
        "prin_end_bal",
        month_end="snapshot_dt",
        aging_bucket=AGING_BUCKET_EXPR,
    )


def month_end_aging(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate loan count and principal by month-end and aging bucket; each final status has its own bucket."""
    bucket_totals = summarize(
        _month_end_aging_buckets(LoanBook.of(spark, source)),
        ["month_end", "aging_bucket"],
        loan_count="count(*)",
        prin_end_bal=total("prin_end_bal"),
    )
    return derive(
        bucket_totals, loan_share=f"loan_count / sum(loan_count) {over(['month_end'])}"
    )


def roll_rate_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly transition rates between aging buckets for loans open at the previous month-end."""
    previous_expr = f"lag(struct(month_end, status, aging_bucket, prin_end_bal)) {over(['loan_id'], ['month_end'])}"
    month_pairs = derive(
        _month_end_aging_buckets(LoanBook.of(spark, source)), previous=previous_expr
    ).where(
        f"previous.month_end = {trunc_to_month('month_end')} - 1 AND previous.status IN ('ACTIVE', 'PAST DUE')"
    )
    transitions = summarize(
        month_pairs,
        [
            "month_end",
            "previous.aging_bucket AS from_bucket",
            "aging_bucket AS to_bucket",
        ],
        loan_count="count(*)",
        from_balance=total("previous.prin_end_bal"),
    )
    return derive(
        transitions,
        roll_rate=f"loan_count / sum(loan_count) {over(['month_end', 'from_bucket'])}",
    )


def lifetime_outcome_odds(
    spark: SparkSession, source: Source, months: int = 60
) -> DataFrame:
    """Estimate the probability of each final status after 1 to ``months`` months, per starting bucket.

    Pooled roll rates form the monthly transition matrix of a Markov chain. The last day of the roll is excluded,
    because instalments not yet due count as missed on that day.
    """
    book = LoanBook.of(spark, source)
    roll_rates = roll_rate_matrix(spark, book).where(f"month_end < {book.report_day}")
    # Safe to collect: eight buckets give at most 64 rows.
    transitions = summarize(
        roll_rates, ["from_bucket", "to_bucket"], loans="sum(loan_count)"
    ).collect()

    from_buckets = sorted({row.from_bucket for row in transitions})
    buckets = sorted(
        {*from_buckets, *(row.to_bucket for row in transitions), *OUTCOMES.values()}
    )
    counts = np.diag([float(bucket not in from_buckets) for bucket in buckets])
    for row in transitions:
        counts[buckets.index(row.from_bucket), buckets.index(row.to_bucket)] = row.loans
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)

    rows, n_step_matrix = [], np.eye(len(buckets))
    for months_ahead in range(1, months + 1):
        n_step_matrix = n_step_matrix @ transition_matrix
        for start in from_buckets:
            probs = {
                name: n_step_matrix[buckets.index(start), buckets.index(end)]
                for name, end in OUTCOMES.items()
            }
            rows.append({"from_bucket": start, "months_ahead": months_ahead, **probs})
    return spark.createDataFrame(pa.Table.from_pylist(rows, OUTCOME_PROBABILITY_SCHEMA))


def first_payment_miss_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of loans past due on their first due date, by month, subtype and channel."""
    book = LoanBook.of(spark, source)
    segments = dimension.with_subtype(book.with_application(book.accounts), book.lookup)
    first_instalments = (
        book.open_verdicts.where("pmt_number = 1")
        .join(book.lives(), "loan_id")
        .where(endings.is_day_in_roll("end_dt", book.calendar))
        .join(project(segments, "loan_id", "loan_type_sub", "channel"), "loan_id")
    )
    segment_counts = summarize(
        first_instalments,
        [f"{trunc_to_month('end_dt')} AS month_start", "loan_type_sub", "channel"],
        loan_count="count(*)",
        missed_count=f"count_if(paid_in_full_flag = 0 AND {endings.is_open('end_dt', book.calendar)})",
    )
    return derive(segment_counts, miss_rate="missed_count / loan_count")


def delinquency_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each episode of consecutive past-due days with its duration, maximum DPD, opening balance and outcome."""
    loan_window = over(["loan_id"], ["from_dt"])
    intervals = derive(
        LoanBook.of(spark, source).stretches(status=True),
        next_status=f"if(lead(has_prior_day) {loan_window}, lead(status) {loan_window}, 'OPEN')",
    )
    episodes = number_islands(
        intervals.where("status = 'PAST DUE'"),
        ["loan_id"],
        "from_dt",
        "to_dt + 1",
        "spell",
    )
    return summarize(
        episodes,
        ["loan_id", "int(spell) AS episode_number"],
        start_dt="min(from_dt)",
        end_dt="max(to_dt)",
        day_count=f"sum({DAY_COUNT})",
        max_dpd=f"max(dpd + {DAY_COUNT} - 1)",
        start_balance="min_by(prin_end_bal, from_dt)",
        outcome="max_by(if(next_status = 'ACTIVE', 'CURED', next_status), from_dt)",
    )


def collections_worklist(
    spark: SparkSession, source: Source, per_state: int = 5
) -> DataFrame:
    """Return the largest past-due balances in each state, as of the day before the run date.

    Loans one day past due are excluded: on that date their instalment may not be due yet.
    """
    book = LoanBook.of(spark, source)
    past_due = roll.snapshot_on_day(book.stretches(status=True), book.report_day).where(
        "prin_end_bal > 0 AND dpd >= 2"
    )
    candidates = past_due.join(
        dimension.published(book.accounts, "loan_id", "state"), "loan_id"
    )
    ranked = top_n_per_group(
        candidates,
        ["state"],
        ["prin_end_bal DESC", "dpd DESC", "loan_id"],
        per_state,
        "list_rank",
    )
    return project(ranked, "state", "list_rank", "loan_id", "dpd", "prin_end_bal")
