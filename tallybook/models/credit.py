"""Credit risk models for charge-offs, missed instalments and recoveries.

Features are scaled manually so that one unit roughly matches the effect size that is plausible a priori.
A fixed penalty on the unstandardized coefficients then regularizes small books and weakens as the data grows.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.frames import (
    PRECEDING_ROWS_FRAME,
    derive,
    over,
    hint_sort_merge,
    summarize,
)
from tallybook.mart import change_log, endings
from tallybook.models.training import fit_and_score, months_before, time_split_expr
from tallybook.plans.book import LoanBook, Source

OUTCOME_DAYS = 365
PRIOR_STRENGTH = 25.0

# Features available when a loan is funded.
FUNDING_FEATURES = {
    "credit_score": "(if(app_credit_score > 0, app_credit_score, NULL) - 400) / 15",
    "unscored": "3 * int((app_credit_score > 0) IS NOT TRUE)",
    "amount": "ln(if(loan_amount > 0, loan_amount, NULL) / 2000)",
    "rate": "(contractual_interest_rate - 80) / 40",
    "reloan": "2 * int(source_type = 'Reloan')",
    "refinance": "2 * int(contract_type = 'Refinance')",
    "pays_monthly": "upper(payment_frequency) = 'MONTHLY'",
    "pays_weekly": "upper(payment_frequency) = 'WEEKLY'",
}

# Features from earlier instalments, available at the start of a billing period.
PAYMENT_HISTORY_FEATURES = {
    "missed_last": "10 * missed_1",
    "missed_second_last": "5 * missed_2",
    "missed_last_two": "5 * missed_1 * missed_2",
    "missed_last_three": "5 * missed_1 * missed_2 * missed_3",
    "paid_nothing_last": "5 * missed_1 * int(last_paid <= 0)",
    "share_missed": "5 * share_missed",
    "age": "2 * ln(pmt_number)",
}

# Features available on the charge-off date.
CHARGE_OFF_FEATURES = {
    "bankrupt": "filed_dt <= charge_off_date",
    "credit_score": "(if(app_credit_score > 0, app_credit_score, NULL) - 400) / 100",
    "share_repaid": "least(greatest(try_divide(repaid, loan_amount), 0), 1)",
}


def _build_logistic_regression(rows: int) -> LogisticRegression:
    return LogisticRegression(
        regParam=PRIOR_STRENGTH / rows, standardization=False, maxIter=50, tol=1e-5
    )


def charge_off_model(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Predict the probability of charge-off within a year of funding, for loans with a complete outcome window.

    The most recent year of those loans is held out for testing.
    """
    book = LoanBook.of(spark, source)
    examples = derive(
        book.lives().where(f"first_dt < {months_before(book.run_date, 12)}"),
        split=time_split_expr("first_dt", months_before(book.run_date, 24)),
        label=f"int((charge_off_date <= first_dt + {OUTCOME_DAYS}) IS TRUE)",
    ).join(book.with_application(book.accounts), "loan_id")
    scored = fit_and_score(
        examples,
        ["loan_id", "split", "label"],
        FUNDING_FEATURES,
        _build_logistic_regression,
        model_dir,
    )
    return scored.withColumnRenamed("score", "probability")


def instalment_miss_model(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Predict the probability that an open loan misses its instalment, as of the start of the billing period.

    The most recent year of periods is held out for testing.
    """
    book = LoanBook.of(spark, source)
    loan_window = over(["loan_id"], ["pmt_number"])
    payment_history = derive(
        book.open_verdicts, label="1 - paid_in_full_flag"
    ).transform(
        derive,
        **{
            f"missed_{offset}": f"lag(label, {offset}) {loan_window}"
            for offset in (1, 2, 3)
        },
        last_paid=f"lag(paid_amt) {loan_window}",
        share_missed=f"avg(label) {over(['loan_id'], ['pmt_number'], PRECEDING_ROWS_FRAME)}",
        split=time_split_expr("end_dt", months_before(book.run_date, 12)),
    )
    examples = (
        hint_sort_merge(payment_history)
        .join(book.lives(), "loan_id")
        .where(f"label IS NOT NULL AND end_dt <= {book.report_day}")
        .where(endings.is_open("start_dt - 1", book.calendar))
        .join(book.with_application(book.accounts), "loan_id")
    )
    features = {**FUNDING_FEATURES, **PAYMENT_HISTORY_FEATURES}
    scored = fit_and_score(
        examples,
        ["loan_id", "pmt_number", "split", "label"],
        features,
        _build_logistic_regression,
        model_dir,
    )
    return scored.withColumnRenamed("score", "probability")


def recovery_share_model(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Predict the one-year recovery rate on charged-off principal, for charge-offs with a complete outcome window.

    The most recent year of those charge-offs is held out for testing.
    """
    book = LoanBook.of(spark, source).staging("bookings")
    losses = derive(book.lives(), lost=endings.CHARGE_OFF.principal_plug).where(
        f"lost > 0 AND charge_off_date < {months_before(book.run_date, 12)}"
    )
    days_since_charge_off = "datediff(loan_transaction_date, charge_off_date)"
    in_recovery_window = f"{endings.is_transaction_in_roll(book.calendar)} AND {days_since_charge_off} BETWEEN 0 AND {OUTCOME_DAYS}"
    # For point-in-time correctness, include payments that were not reversed until after the charge-off.
    valid_at_charge_off = f"{days_since_charge_off} <= 0 AND (revs_flag = 0 OR loan_reversal_date > charge_off_date)"
    outcomes = summarize(
        losses.join(hint_sort_merge(book.bookings), "loan_id"),
        ["loan_id", "charge_off_date", "lost"],
        recovered=f"sum(if({in_recovery_window}, prin_recovery_pmt + int_recovery_pmt, 0)) / 100",
        repaid=f"sum(if({valid_at_charge_off}, prin_pmt, 0)) / 100",
    )
    examples = derive(
        outcomes.join(
            change_log.first_bankruptcy_filings(book.sources["account_history"]),
            "loan_id",
            "left",
        ),
        split=time_split_expr("charge_off_date", months_before(book.run_date, 24)),
        label="least(greatest(recovered / double(lost), 0D), 1D)",
    ).join(book.with_application(book.accounts), "loan_id")

    def build_fractional_logit(rows: int) -> GeneralizedLinearRegression:
        return GeneralizedLinearRegression(
            family="binomial", regParam=PRIOR_STRENGTH / rows, tol=1e-3
        )

    scored = fit_and_score(
        examples,
        ["loan_id", "split", "label"],
        CHARGE_OFF_FEATURES,
        build_fractional_logit,
        model_dir,
    )
    return scored.withColumnRenamed("score", "prediction")
