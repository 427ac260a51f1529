"""Tests for models: row selection, labels, held-out accuracy and leakage of future data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tallybook import LoanBook, cli
from tallybook.models import behaviour, credit, forecast
from tests.books import BookBuilder, generate_messy_book
from tests.expected import ByLoan, Expected, assert_same_rows

LABEL_QUERIES = {
    credit.charge_off_model: """
        SELECT loan_id, if(first_dt < '2022-07-01', 'train', 'test') AS split,
            if(co_date <= first_dt + 365, 1, 0) AS label
        FROM rolled_loans LEFT JOIN last_event_dates USING (loan_id) WHERE first_dt < '2023-07-01'
    """,
    credit.instalment_miss_model: """
        SELECT loan_id, pmt_number, if(end_dt < '2023-07-01', 'train', 'test') AS split, 1 - paid_in_full_flag AS label
        FROM billing_periods JOIN instalment_verdicts USING (loan_id, pmt_number) JOIN daily_loan_status USING (loan_id)
        WHERE snapshot_dt = start_dt - 1 AND days_on_book > 0 AND end_dt < '2024-07-01' AND label IS NOT NULL
    """,
    credit.recovery_share_model: """
        SELECT loan_id, if(event_dt < '2022-07-01', 'train', 'test') AS split,
            least(greatest(sum(if(snapshot_dt - event_dt BETWEEN 0 AND 365, prin_recovery_pmt + int_recovery_pmt, 0))
                / max(prin_plug), 0), 1) AS label
        FROM end_of_life_plugs JOIN daily_running_totals USING (loan_id)
        WHERE event_type = 'CHARGE OFF' AND prin_plug > 0 AND event_dt < '2023-07-01' GROUP BY ALL
    """,
    forecast.daily_collections_forecast: """
        SELECT snapshot_dt, if(snapshot_dt < '2024-01-01', 'train', 'test') AS split,
            sum(prin_pmt + int_pmt)::DECIMAL(28, 2) AS collected_amt
        FROM daily_running_totals GROUP BY ALL
    """,
    behaviour.payer_behaviour_clusters: """
        SELECT loan_id, avg(1 - paid_in_full_flag) AS miss_share,
            avg(if(event_dt < end_dt, paid_in_full_flag, 0)) AS early_share,
            avg((paid_amt > schd_pmt_amt)::INT) AS over_share
        FROM billed_periods WHERE paid_in_full_flag IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
    """,
}


@pytest.fixture(scope="module")
def large(spark, data_dir):
    return LoanBook.of(spark, str(data_dir / "sf0.1")).staging(
        "loans", "bookings", "open_verdicts"
    )


@pytest.fixture(scope="module")
def small(spark, unruly_dir):
    return LoanBook.of(spark, unruly_dir).staging("loans", "bookings", "open_verdicts")


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def held_out(df: pd.DataFrame, prediction_col: str) -> pd.DataFrame:
    """Return the test split, asserting predictions are in [0, 1] and beat the training-mean baseline on test MSE."""
    test_df = df[df.split == "test"]
    assert df[prediction_col].between(0, 1).all()
    assert ((test_df.label - test_df[prediction_col]) ** 2).mean() < (
        (test_df.label - df.label[df.split == "train"].mean()) ** 2
    ).mean()
    return test_df


@pytest.mark.parametrize("name", cli.MODELS)
def test_model_returns_scores_with_insufficient_training_data(spark, tmp_path, name):
    book = BookBuilder()
    book.loan("only", "2023-01-01")
    for month in (2, 3, 4):
        book.due("only", f"2023-0{month}-01", 10)
    book.other("only", "2023-05-01", "Charge Off", charged_off_principal=1)
    scored_df = (
        cli.MODELS[name](spark, book.write(tmp_path)).drop("main_reason").toPandas()
    )
    assert len(scored_df) and scored_df.notna().all(axis=None)


def test_charge_off_model_auc_is_comparable_to_credit_score(
    spark, large, data_dir, tmp_path
):
    scores_df = Expected(str(data_dir / "sf0.1"))["loan_risk_bands"].to_pandas()
    test_df = held_out(
        credit.charge_off_model(spark, large, str(tmp_path))
        .toPandas()
        .merge(scores_df),
        "probability",
    )
    assert (
        auc(test_df.label, test_df.probability)
        > auc(test_df.label, -test_df.app_credit_score.fillna(-np.inf)) - 0.01
    )
    assert len(list(tmp_path.glob("model-*/metadata"))) == 1


def test_instalment_model_auc_beats_previous_outcome_baseline(spark, large):
    previous_df = large.open_verdicts.selectExpr(
        "loan_id", "pmt_number + 1 AS pmt_number", "1 - paid_in_full_flag AS missed"
    )
    test_df = held_out(
        credit.instalment_miss_model(spark, large)
        .toPandas()
        .merge(previous_df.toPandas(), how="left"),
        "probability",
    )
    assert auc(test_df.label, test_df.probability) > auc(
        test_df.label, test_df.missed.fillna(0)
    )


def test_recovery_model_beats_mean_baseline(spark, large):
    assert (
        len(
            held_out(credit.recovery_share_model(spark, large).toPandas(), "prediction")
        )
        >= 300
    )


def test_forecast_beats_previous_month_mean_baseline(spark, large):
    forecast_df = forecast.daily_collections_forecast(spark, large).toPandas()
    actual = forecast_df.collected_amt.astype(float)
    month = pd.to_datetime(forecast_df.snapshot_dt).dt.to_period("M")
    baseline = (month - 1).map(actual.groupby(month).mean())
    is_test = forecast_df.split == "test"
    assert ((actual - forecast_df.forecast_amt)[is_test] ** 2).mean() < 0.8 * (
        (actual - baseline)[is_test] ** 2
    ).mean()


def test_forecast_has_no_leakage_from_same_month_payments(spark, small, tmp_path):
    book = generate_messy_book(seed=1, loans=400)
    payments = book.rows["payment_transaction"]
    payments[:] = [
        row
        for row in payments
        if (row["transaction_date"] or date.min) < date(2024, 6, 1)
    ]
    with_june_df, without_june_df = (
        forecast.daily_collections_forecast(spark, source)
        for source in (small, book.write(tmp_path))
    )
    assert_same_rows(
        without_june_df.drop("collected_amt"), with_june_df.drop("collected_amt")
    )


def test_clusters_have_lower_inertia_than_miss_share_quartiles(spark, large):
    loans_df = (
        behaviour.payer_behaviour_clusters(spark, large)
        .toPandas()
        .sort_values(["miss_share", "loan_id"])
    )
    features = loans_df[list(behaviour.PAYER_SHARES)].to_numpy()
    cluster_ids = loans_df.cluster_id.to_numpy()
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == cluster_ids
    ).mean() > 0.97
    quartile_inertia = sum(
        ((group - group.mean(axis=0)) ** 2).sum()
        for group in np.array_split(features, 4)
    )
    assert ((features - centroids[cluster_ids]) ** 2).sum() < quartile_inertia


def test_anomaly_scores_reflect_feature_rarity(spark, tmp_path):
    book = BookBuilder()
    for index in range(100):
        book.loan(f"L{index}")
    for day in range(2, 9):
        book.payment("L0", f"2024-06-0{day}", 5, reversed=True)
    for index in range(10):
        book.rate_edit(f"L{index}", "2024-06-05", 10, 20)
    scores = ByLoan(behaviour.unusual_loan_scores(spark, book.write(tmp_path)))
    assert [
        scores(loan_id, "score", "main_reason") for loan_id in ("L0", "L1", "L99")
    ] == [
        [(pytest.approx(3), "reversals")],
        [(pytest.approx(1), "rate_edits")],
        [(0, None)],
    ]
