"""Unsupervised models of loan behaviour: clustering and anomaly detection."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from tallybook.functions.frames import (
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    derive,
    case_when,
    over,
    project,
    summarize,
)
from tallybook.functions.money import cast_total, from_cents
from tallybook.mart import change_log, endings
from tallybook.plans.book import LoanBook, Source
from tallybook.reports.cash import billed_periods
from tallybook.sources.scratch import materialize

MIN_PERIODS = 3
K_MEANS_ATTEMPTS = 3
PAYER_SHARES = {
    "miss_share": "paid_in_full_flag = 0",
    "early_share": "paid_in_full_flag = 1 AND event_dt < end_dt",
    "over_share": "paid_amt > schd_pmt_amt",
}

SIGNALS = ("reversals", "rate_edits", "adjustments", "adjusted_amt", "plug_amt")
BINS_PER_DOUBLING = 8


def payer_behaviour_clusters(
    spark: SparkSession, source: Source, kinds: int = 4, seed: int = 7
) -> DataFrame:
    """Cluster loans with at least three evaluated instalments by the shares missed, paid early and overpaid.

    Many loans have the same feature vector, so k-means runs on the distinct points, weighted by loan count.
    It can converge to a poor local optimum, so the lowest-cost model from several initializations is used.
    """
    evaluated_periods = billed_periods(LoanBook.of(spark, source)).where(
        "paid_in_full_flag IS NOT NULL"
    )
    share_exprs = {
        name: f"count_if({condition}) / count(*)"
        for name, condition in PAYER_SHARES.items()
    }
    loans = summarize(evaluated_periods, ["loan_id"], **share_exprs, periods="count(*)")
    payers = materialize(loans.where(f"periods >= {MIN_PERIODS}"), "payers")
    feature_vector = array_to_vector(array(*PAYER_SHARES))
    points = materialize(
        summarize(payers, PAYER_SHARES, loans="count(*)"), "points"
    ).withColumn("features", feature_vector)
    if points.count() < 2:
        return project(payers, "loan_id", *PAYER_SHARES, cluster_id="0")

    k_means = KMeans(
        k=kinds, weightCol="loans", predictionCol="cluster_id", maxIter=100
    )
    fit_model = inheritable_thread_target(spark)(
        lambda offset: k_means.fit(points, {k_means.seed: seed + offset})
    )
    with ThreadPoolExecutor(K_MEANS_ATTEMPTS) as pool:
        model = min(
            pool.map(fit_model, range(K_MEANS_ATTEMPTS)),
            key=lambda fitted: fitted.summary.trainingCost,
        )
    return project(
        model.transform(payers.withColumn("features", feature_vector)),
        "loan_id",
        *PAYER_SHARES,
        "cluster_id",
    )


def unusual_loan_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an anomaly score for each loan in the roll from its reversals, rate edits, adjustments and plug.

    Each signal contributes -log10 of the fraction of the book's loans with an equal or higher value, so a
    one-in-a-thousand value adds 3 and the lowest adds 0. ``main_reason`` names the largest contributor.
    No distribution is assumed, and one extreme outlier does not mask the others.
    """
    book = LoanBook.of(spark, source)
    lifetimes = book.lives(
        reversals="count_if(revs_flag = 1)",
        adjustments="count_if(counted AND (prin_bal_adj != 0 OR int_reschd_adj != 0 OR int_waived != 0))",
        adjusted_amt=from_cents(
            "sum(if(counted, abs(prin_bal_adj) + abs(int_reschd_adj) + abs(int_waived), 0))"
        ),
    )
    edit_counts = summarize(
        change_log.rate_edits(book.sources["account_history"]),
        ["loan_id"],
        rate_edits="count(*)",
    )
    has_terminal_event = f"coalesce({', '.join(event.day for event in endings.TERMINAL_EVENTS)}) IS NOT NULL"
    signals = derive(
        lifetimes.join(edit_counts, "loan_id", "left"),
        rate_edits="coalesce(rate_edits, 0)",
        plug_amt=cast_total(f"if({has_terminal_event}, abs(total_net_principal), 0)"),
    )
    return with_anomaly_score(
        materialize(project(signals, "loan_id", *SIGNALS), "signals"), SIGNALS
    )


def with_anomaly_score(rows: DataFrame, signals: tuple[str, ...]) -> DataFrame:
    """Add ``score`` and ``main_reason`` based on the upper-tail probabilities of non-negative ``signals``.

    The probabilities are estimated from log-scale histograms with fewer than a thousand bins per signal.
    """
    # Encode the signal and bin as one integer key so that a single small map holds all rarity scores.
    bin_keys = {
        signal: f"int(log2(1 + {signal}) * {BINS_PER_DOUBLING}) * {len(signals)} + {index}"
        for index, signal in enumerate(signals)
    }
    binned = rows.selectExpr(
        f"posexplode(array({', '.join(bin_keys.values())})) AS (signal, cell)"
    )
    total_count, tail_count = (
        f"sum(members) {over(['signal'], ['cell DESC'], frame)}"
        for frame in (UNBOUNDED_FRAME, CUMULATIVE_FRAME)
    )
    rarity_lookup = (
        summarize(binned, ["signal", "cell"], members="count(*)")
        .transform(derive, rarity=f"log10({total_count} / {tail_count})")
        .selectExpr("map_from_entries(collect_list(struct(cell, rarity)))")
    )
    signal_scores = {
        f"{signal}_rarity": f"rarities[{bin_key}]"
        for signal, bin_key in bin_keys.items()
    }
    max_score = f"greatest({', '.join(signal_scores)})"
    return project(
        derive(rows.withColumn("rarities", rarity_lookup.scalar()), **signal_scores),
        *rows.columns,
        score=" + ".join(signal_scores),
        main_reason=case_when(
            (f"{signal}_rarity = nullif({max_score}, 0)", f"'{signal}'")
            for signal in signals
        ),
    )
