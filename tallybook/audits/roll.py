"""Audit checks on the daily balance roll."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import (
    derive,
    case_when,
    over,
    project,
    hint_sort_merge,
    union_by_name,
    summarize,
)
from tallybook.functions.money import cast_total, sum_columns
from tallybook.mart import closures, endings
from tallybook.mart.interest import rate_states
from tallybook.mart.roll import last_day_value
from tallybook.operators.stretches import (
    DAY_COUNT,
    build_from_breakpoints,
    intersect_intervals,
)
from tallybook.plans.book import LoanBook, Source

# Differences within these tolerances are treated as rounding error.
PLUG_INTEREST_TOLERANCE = 0.025
CONTINUITY_TOLERANCE = 0.005
RATE_TOLERANCE = 0.0001


def plug_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return charge-offs and refinances whose amounts in the roll differ from the booked amounts."""
    event_structs = ", ".join(f"""struct(
            '{event.event_type}' AS event_type, {event.day} AS event_dt,
            {event.principal} AS prin_computed, {event.principal}_cl AS prin_booked,
            {cast_total(f"{event.principal} - {event.principal}_cl")} AS prin_diff,
            {event.interest} AS int_computed, {event.interest}_cl AS int_booked,
            {event.interest} - {event.interest}_cl AS int_diff
        )""" for event in (endings.CHARGE_OFF, endings.REFINANCE))
    return (
        LoanBook.of(spark, source)
        .stretches(interest=True)
        .where("from_dt IN (charge_off_date, refi_date)")
        .selectExpr("loan_id", "from_dt", f"inline(array({event_structs}))")
        .where("from_dt = event_dt")
        .where(
            f"prin_diff != 0 OR int_diff IS NULL OR abs(int_diff) > {PLUG_INTEREST_TOLERANCE}"
        )
        .drop("from_dt")
    )


def roll_continuity_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return loan-days whose opening principal or interest differs from the previous day's closing balance.

    Balances are continuous within an interval by construction, so only the first day of each is checked.
    """

    def build_prior_close_expr(closing_expr: str) -> str:
        lag_expr = f"lag({closing_expr}) {over(['loan_id'], ['from_dt'])}"
        return case_when([("from_dt = first_dt", "0D"), ("has_prior_day", lag_expr)])

    intervals = derive(
        LoanBook.of(spark, source).roll,
        prin_prior=build_prior_close_expr("double(prin_end_bal)"),
        int_prior=build_prior_close_expr(last_day_value("int_end_bal")),
    )
    balances = intervals.selectExpr(
        "loan_id",
        "from_dt AS snapshot_dt",
        """stack(2, 'principal', status, prin_prior, double(prin_beg_bal), 'interest', status, int_prior, int_beg_bal)
           AS (balance_type, status, prior_close, opening_bal)""",
    )
    return derive(balances, gap="opening_bal - prior_close").where(
        f"abs(gap) > {CONTINUITY_TOLERANCE}"
    )


def ledger_roll_tie_out(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the ledger to the roll, with totals for included rows and for each exclusion reason."""
    book = LoanBook.of(spark, source)
    date_col = "loan_transaction_date"
    dispositions = {
        "reversed": "revs_flag = 1",
        "no_key": f"loan_id IS NULL OR {date_col} IS NULL",
        "unknown_loan": "is_known IS NULL",
        "loan_not_rolled": "first_dt IS NULL",
        "before_first_day": f"{date_col} < first_dt",
        "after_last_day": f"{date_col} > {book.calendar.last_day}",
        "after_close": f"{date_col} > loan_closed_dt",
    }
    disposition_expr = case_when(
        [(condition, f"'{name}'") for name, condition in dispositions.items()],
        "'rolled'",
    )
    accounts = project(book.sources["loan_account"], "loan_id", is_known="true").join(
        book.loans, "loan_id", "left"
    )
    return summarize(
        book.ledger.join(accounts, "loan_id", "left"),
        [f"{disposition_expr} AS disposition"],
        row_count="count(*)",
        loan_count="count(DISTINCT loan_id)",
        **sum_columns(
            "grs_disb_amt", "prin_pmt", "int_pmt", "prin_refi", "prin_chrg_off"
        ),
    )


def rate_snapshot_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return snapshots whose rate differs from the roll's rate on that date, with the source of the roll's rate."""
    book = LoanBook.of(spark, source)
    loan_snapshots = hint_sort_merge(book.sources["snapshot_loan_account"]).join(
        book.loans, "loan_id"
    )
    snapshot_rates = project(
        loan_snapshots.where(endings.is_day_in_roll("snapshot_dt", book.calendar)),
        "loan_id",
        "int_rate_orig",
        from_dt="snapshot_dt",
        snapshot_rate="interest_rate",
        precedence="1",
    )
    breakpoints = union_by_name(snapshot_rates, rate_states(book.rate_history))
    rate_comparison = project(
        build_from_breakpoints(
            breakpoints, "loan_id", book.calendar.last_day, carried=["history_rate"]
        ).where("precedence = 1"),
        "loan_id",
        "from_dt AS snapshot_dt",
        "snapshot_rate",
        curr_int_rate="coalesce(history_rate, int_rate_orig)",
        rate_source="if(history_rate IS NULL, 'contract', 'history')",
    )
    return rate_comparison.where(
        f"abs(snapshot_rate - curr_int_rate) > {RATE_TOLERANCE} OR (snapshot_rate IS NULL) != (curr_int_rate IS NULL)"
    )


def closure_date_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return loans whose recorded closing date differs from the date their booked principal was settled."""
    book = LoanBook.of(spark, source)
    finding_expr = case_when(
        [
            ("loan_closed_dt IS NULL", "'not_closed'"),
            ("settled_dt IS NULL", "'closed_with_balance'"),
            ("loan_closed_dt < settled_dt", "'closed_early'"),
        ],
        "'closed_late'",
    )
    mismatches = closures.compute_settlements(book.booked(), book.calendar).where(
        "loan_closed_dt IS DISTINCT FROM settled_dt"
    )
    return project(
        mismatches,
        "loan_id",
        "loan_closed_dt",
        "settled_dt",
        "final_balance",
        finding=finding_expr,
    )


def roll_restatements(
    spark: SparkSession, source: Source, earlier_run: date | None = None
) -> DataFrame:
    """Summarize, per loan, the days whose status, days past due or principal changed since an earlier run.

    ``earlier_run`` defaults to the first day of the reporting month. Its roll is rebuilt from
    the source data as of that date.
    """
    book = LoanBook.of(spark, source)
    earlier_book = book.as_run_on(
        earlier_run or (book.run_date - timedelta(days=1)).replace(day=1)
    )
    # Days past due increase within an interval, so compare the delinquency start date instead.
    dpd_start_expr = "if(dpd > 0, from_dt - dpd, NULL)"
    old_roll, new_roll = (
        derive(run.stretches(status=True), dpd_zero=dpd_start_expr)
        for run in (earlier_book, book)
    )
    compare_cols = ["status", "dpd_zero", "prin_end_bal"]
    overlaps = intersect_intervals("loan_id", compare_cols, old=old_roll, new=new_roll)
    return summarize(
        overlaps.where(
            " OR ".join(
                f"old.{column} IS DISTINCT FROM new.{column}" for column in compare_cols
            )
        ),
        ["loan_id"],
        first_dt="min(from_dt)",
        last_dt="max(to_dt)",
        restated_days=f"sum({DAY_COUNT})",
        status_days=f"sum(if(old.status != new.status, {DAY_COUNT}, 0))",
        max_prin_change=cast_total("max(abs(new.prin_end_bal - old.prin_end_bal))"),
    )
