"""Charge-offs and recoveries by age."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, product

from tallybook.functions.dates import trunc_to_month, calendar_months_between
from tallybook.functions.frames import (
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    derive,
    over,
    project,
    summarize,
)
from tallybook.functions.money import from_cents, total
from tallybook.mart import roll
from tallybook.mart.endings import CHARGE_OFF, FINAL_STATUSES
from tallybook.plans.book import LoanBook, Source


def vintage_loss_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cumulative principal charge-offs by funding month and risk segment, for each month on book to date."""
    book = LoanBook.of(spark, source)
    event_intervals = book.stretches().where(
        "from_dt = first_dt OR grs_disb_amt != 0 OR prin_chrg_off != 0"
    )
    totals_by_age = summarize(
        event_intervals.join(book.risk_segments, "loan_id"),
        [
            f"{trunc_to_month('first_dt')} AS vintage",
            "app_risk_segment",
            f"{calendar_months_between('first_dt', 'from_dt')} AS age",
        ],
        funded="count_if(from_dt = first_dt)",
        disbursed="sum(grs_disb_amt)",
        lost="sum(prin_chrg_off)",
    )
    cohort_keys = ["vintage", "app_risk_segment"]
    curves = derive(
        totals_by_age,
        loan_count=f"sum(funded) {over(cohort_keys, ['age'], UNBOUNDED_FRAME)}",
        disbursed_amt=total("disbursed", over(cohort_keys, ["age"], UNBOUNDED_FRAME)),
        cumm_charged_off=total("lost", over(cohort_keys, ["age"], CUMULATIVE_FRAME)),
        flat_until=f"coalesce(lead(age) {over(cohort_keys, ['age'])} - 1, {calendar_months_between('vintage', book.report_day)})",
    )
    return project(
        curves,
        *cohort_keys,
        "explode(sequence(age, flat_until)) AS months_on_book",
        "loan_count",
        "disbursed_amt",
        "cumm_charged_off",
        loss_rate="try_divide(double(cumm_charged_off), double(disbursed_amt))",
    )


def recovery_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Compute recoveries relative to charged-off principal, by charge-off month and months since charge-off."""
    booked = LoanBook.of(spark, source).booked()
    written_off = booked.where(
        f"from_dt >= {CHARGE_OFF.day} AND {CHARGE_OFF.principal_plug} > 0"
    )
    loan_months = summarize(
        roll.to_monthly_intervals(written_off),
        ["loan_id", f"{trunc_to_month(CHARGE_OFF.day)} AS cohort", "month_start"],
        lost=from_cents(f"max({CHARGE_OFF.principal_plug})"),
        recovered=from_cents("sum(prin_recovery_pmt + int_recovery_pmt)"),
    )
    monthly = summarize(
        loan_months,
        [
            "cohort",
            f"{calendar_months_between('cohort', 'month_start')} AS months_since",
        ],
        loan_count="count(*)",
        charged_off_amt=total("lost"),
        recovered_amt=total("recovered"),
    )
    curves = derive(
        monthly,
        cumm_recovered=total(
            "recovered_amt", over(["cohort"], ["months_since"], CUMULATIVE_FRAME)
        ),
    )
    return derive(
        curves, recovery_rate="double(cumm_recovered) / double(charged_off_amt)"
    )


def charge_off_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the Kaplan-Meier probability of surviving without a charge-off, by risk segment and loan age in days.

    Loans that are refinanced, paid off or still open are at risk until their exit date and right-censored there.
    """
    book = LoanBook.of(spark, source)
    end_date_expr = f"greatest(least({', '.join(FINAL_STATUSES.values())}, {book.calendar.last_day}), first_dt)"
    exits = derive(
        book.lives().join(book.risk_segments, "loan_id"), ended=end_date_expr
    ).transform(derive, exit_dt=book.calendar.on_or_after("ended"))
    durations = summarize(
        exits,
        ["app_risk_segment", "datediff(exit_dt, first_dt) AS duration_days"],
        exits="count(*)",
        losses="count_if(charge_off_date <= exit_dt)",
    )
    at_risk_expr = f"sum(exits) {over(['app_risk_segment'], ['duration_days DESC'], CUMULATIVE_FRAME)} AS at_risk"
    event_table = project(
        durations, "app_risk_segment", "duration_days", at_risk_expr, "losses"
    ).where("losses > 0")
    age_window = Window.partitionBy("app_risk_segment").orderBy("duration_days")
    return event_table.withColumn(
        "survival", product(expr("1 - losses / at_risk")).over(age_window)
    )
