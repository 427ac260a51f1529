"""Shared training and scoring steps for supervised models."""

from collections.abc import Callable, Mapping
from datetime import date
from uuid import uuid4

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybook.functions.dates import date_literal
from tallybook.functions.frames import project, summarize
from tallybook.sources.scratch import create_scratch_folder, materialize

Features = Mapping[str, str]


def months_before(run_date: date, months: int) -> str:
    """Return a SQL expression for the date ``months`` months before the run date."""
    return f"add_months({date_literal(run_date)}, -{months})"


def time_split_expr(date_expr: str, test_start_date: str) -> str:
    """Return a SQL expression for a time-based split in which all test data follows the training data."""
    return f"if({date_expr} < {test_start_date}, 'train', 'test')"


def fit_and_score(
    examples: DataFrame,
    output_cols: list[str],
    features: Features,
    estimator_factory: Callable[[int], Estimator],
    model_dir: str | None = None,
) -> DataFrame:
    """Fit on rows whose ``split`` is train, save the model, and return ``output_cols`` and ``score`` for all rows.

    ``estimator_factory`` receives the number of training rows. Null features are imputed with 0. The model is
    saved to a new folder under ``model_dir``. If the training label is constant, fitting is skipped
    and that label is used as the score for every row.
    """
    spark = examples.sparkSession
    feature_sql = ", ".join(
        f"coalesce(double({expr}), 0D)" for expr in features.values()
    )
    staged = materialize(
        project(
            examples,
            *dict.fromkeys([*output_cols, "split", "label"]),
            inputs=f"array({feature_sql})",
        ),
        "examples",
    )
    features_df = staged.withColumn("features", array_to_vector(col("inputs")))
    train_df = features_df.where("split = 'train'")
    label_stats = summarize(
        train_df, [], size="count(*)", least="min(label)", greatest="max(label)"
    ).first()
    if label_stats.least == label_stats.greatest:
        return project(
            features_df, *output_cols, score=f"double({label_stats.least or 0})"
        )

    model = estimator_factory(label_stats.size).fit(train_df)
    path = f"{model_dir or create_scratch_folder(spark, 'models')}/model-{uuid4().hex}"
    model.save(path)
    scored = type(model).load(path).transform(features_df)
    if "probability" in scored.columns:
        return scored.select(
            *output_cols, vector_to_array(col("probability"))[1].alias("score")
        )
    return project(scored, *output_cols, score="prediction")
