"""Tests for the query plan properties that determine scalability on a large cluster."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallybook import LoanBook, cli
from tallybook.functions.frames import project
from tallybook.jobs import ingest
from tallybook.jobs.mart import Mart
from tallybook.mart import change_log
from tallybook.operators.sieve import (
    apply_bloom_filter,
    apply_any_bloom_filter,
    split_by_bloom_filter,
)
from tallybook.streaming.change_log import find_candidate_sessions
from tallybook.streaming.payments import join_payoffs_to_fundings
from tests.books import BookBuilder
from tests.plans import (
    NO_BROADCAST_CONF,
    get_explain_output,
    measure_max_shuffle_rows,
    session_settings,
)

LAST_RUN_DATE = date(2024, 6, 30)

# The JVM interprets methods larger than this many bytes instead of JIT-compiling them.
JIT_METHOD_LIMIT = 8000
HOT_KEY_ROWS = 30_000


@pytest.fixture
def static_plans(spark):
    settings = {
        **NO_BROADCAST_CONF,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.usefixtures("static_plans")
@pytest.mark.parametrize(
    "name", ["loan_day_spine", "principal_roll", "interest_roll", "daily_loan_status"]
)
def test_daily_rows_are_exploded_last_and_never_shuffled_or_sorted(
    spark, unruly_dir, name
):
    plan = get_explain_output(cli.QUERIES[name](spark, unruly_dir))
    plan_after_explode = plan[: plan.index("Generate explode(sequence(0, datediff")]
    assert not re.search("Exchange|Sort|Window|Join", plan_after_explode)
    assert not re.search("Cartesian|NestedLoop|Python|Broadcast", plan)


@pytest.mark.usefixtures("static_plans")
def test_ledger_scans_change_log_once_with_predicate_pushdown(spark, unruly_dir):
    plan = get_explain_output(cli.QUERIES["ledger_as_known"](spark, unruly_dir))
    (scan,) = (line for line in plan.splitlines() if "account_history" in line)
    assert re.search(r"PushedFilters: .*LessThan\(createddate.*In\(field", scan)
    assert "oldvalue" not in scan


@pytest.mark.usefixtures("static_plans")
@pytest.mark.parametrize(
    "name",
    [
        "balance_roll_stretches",
        "portfolio_yield",
        "rate_concession_cost",
        "collections_worklist",
    ],
)
def test_codegen_methods_stay_below_jit_limit(spark, unruly_dir, name):
    codegen_output = get_explain_output(cli.QUERIES[name](spark, unruly_dir), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
        < JIT_METHOD_LIMIT
    )


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory) -> str:
    """Write a skewed loan book in which one account has nearly all rows, dated within three weeks."""
    builder = BookBuilder()
    builder.loan("hot")
    builder.loan("quiet")
    for i in range(HOT_KEY_ROWS):
        day = f"2024-06-{1 + i % 20:02d}"
        timestamp = f"{day} {i % 23:02d}:{i % 59:02d}:{i % 53:02d}"
        builder.payment("hot", day, i % 7, "0.01")
        builder.due("hot", day, i % 11, timestamp)
        builder.rate_edit("hot", timestamp, i % 3, i % 13)
        builder.edit("hot", timestamp, change_log.CHARGE_OFF_PRINCIPAL_FIELD, str(i))
    return builder.write(tmp_path_factory.mktemp("hot"))


@pytest.mark.usefixtures("static_plans")
def test_roll_reads_payments_from_staged_ledger(spark, unruly_dir):
    assert "payment_transaction" not in get_explain_output(
        LoanBook.of(spark, unruly_dir).roll
    )


@pytest.fixture
def large_tables(spark):
    with session_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(scope="module")
def quiet_night(spark, tmp_path_factory) -> LoanBook:
    """Build a book of 1,000 loans whose latest nightly batch has one current payment and one backdated to May."""
    builder = BookBuilder()
    for i in range(1000):
        builder.loan(f"L{i}", f"2024-02-{1 + i % 28:02d}")
        for month in range(3, 7):
            builder.payment(f"L{i}", f"2024-0{month}-15", 10)
    builder.payout("L3", "2024-06-29", 1)
    builder.payment("L3", "2024-06-29", 1)
    builder.payment("L1", "2024-06-30", 10)
    builder.payment("L2", "2024-05-20", 10, createddate="2024-06-30")
    return LoanBook.of(spark, builder.write(tmp_path_factory.mktemp("quiet")))


@pytest.mark.usefixtures("large_tables")
def test_upsert_shuffles_only_batch_rows_and_reads_only_affected_months(
    spark, quiet_night, tmp_path
):
    replica = ingest.get_payment_replica(Mart(spark, tmp_path))
    payments_df = quiet_night.sources["payment_transaction"]
    for month_condition in ("< 5", ">= 5"):
        ingest.upsert_payments(
            replica, payments_df.where(f"month(transaction_date) {month_condition}")
        )
    reversal_df = payments_df.where(
        "loan_id = 'L7' AND transaction_date = '2024-03-15'"
    ).replace(False, True, "reversed")
    changes_df = ingest.compute_replica_changes(replica, reversal_df)
    assert changes_df.count() == 1 and measure_max_shuffle_rows(changes_df) <= 2
    assert not any(replica.folders()[1] in path for path in changes_df.inputFiles())


@pytest.mark.usefixtures("large_tables")
def test_edit_batch_shuffles_only_sessions_on_affected_days(spark):
    hourly_expr = "timestamp_seconds(id * 3600)"
    sessions_df = spark.range(HOT_KEY_ROWS).selectExpr(
        "'hot' AS loan_id",
        f"{hourly_expr} AS first_edit",
        f"{hourly_expr} AS last_edit",
    )
    candidates_df = find_candidate_sessions(
        sessions_df, sessions_df.where("first_edit = timestamp_seconds(36 * 3600)")
    )
    assert measure_max_shuffle_rows(candidates_df) == candidates_df.count() == 24


@pytest.mark.usefixtures("static_plans")
def test_funding_join_distributes_hot_key_across_tasks(spark):
    loan_expr = "'hot' AS loan_name"
    date_expr = "DATE'2024-06-01'"
    payoffs_df = project(
        spark.range(1),
        loan_expr,
        payment_id="id",
        old_loan_id="1",
        prin_refi="1",
        loan_transaction_date=date_expr,
    )
    fundings_df = project(
        spark.range(HOT_KEY_ROWS),
        loan_expr,
        disbursal_id="id",
        loan_id="2",
        disbursed_amt="1",
        disbursal_date=date_expr,
    )
    task_counts_df = (
        join_payoffs_to_fundings(payoffs_df, fundings_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    partition_sizes = [row["count"] for row in task_counts_df.collect()]
    assert (
        sum(partition_sizes) == HOT_KEY_ROWS and max(partition_sizes) < HOT_KEY_ROWS / 2
    )


@pytest.mark.parametrize("name", ["kept_other_transactions", "loan_segments"])
def test_aqe_splits_joins_on_skewed_source_keys(spark, tmp_path, name):
    builder = BookBuilder()
    for i in range(HOT_KEY_ROWS // 5):
        builder.loan(f"L{i}", app_id=None if i % 3 else f"A{i}")
        builder.add("loan_application", app_id=f"A{i}")
        builder.other(
            "hot" if i % 3 else f"L{i}",
            "2024-06-01",
            "Reschedule",
            total_interest_due=i,
        )
    source_dir = builder.write(tmp_path)
    for table_name in ("loan_account", "other_transaction"):
        pq.write_table(
            builder.table(table_name),
            f"{source_dir}/{table_name}.parquet",
            row_group_size=500,
        )
    scaled_down_conf = {
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, NO_BROADCAST_CONF | scaled_down_conf):
        result_df = cli.QUERIES[name](spark, source_dir)
        result_df.toArrow()
        assert "skew=true" in get_explain_output(result_df)


def test_split_by_bloom_filter_separates_matched_and_unmatched_rows(spark):
    df = spark.range(3000).selectExpr("nullif(id % 1000, 0) AS key")
    keys_df = df.where("key IS NULL OR key < 10")
    matched_df, unmatched_df = split_by_bloom_filter(df, keys_df)
    assert (matched_df.count(), unmatched_df.count()) == (30, 2970)
    assert unmatched_df.intersect(keys_df).isEmpty()
    assert [
        split_df.count()
        for split_df in split_by_bloom_filter(df, keys_df.where("key > 10"))
    ] == [0, 3000]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.where("key IS NULL OR key % 4 = 0")
    filtered_df = apply_bloom_filter(df, keys_df)
    assert keys_df.subtract(filtered_df).isEmpty()
    assert filtered_df.count() < 50_100
    overlapping_key_dfs = keys_df.where("key < 9000"), keys_df.where(
        "(key < 8000) IS NOT TRUE"
    )
    assert (
        50_000
        <= apply_any_bloom_filter(df, *overlapping_key_dfs).count()
        <= filtered_df.count()
    )
