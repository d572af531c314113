"""Prediction of win, draw and loss probabilities from pre-game features."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import defaults
from rookery.functions.results import (
    OUTCOMES,
    RATING_SCALE,
    both_rated,
    expected_score,
    is_finished,
    rating_gap,
)
from rookery.functions.times import timestamp_literal
from rookery.models.quality import report_metrics
from rookery.schemas import TIME_CLASSES
from rookery.sources import inputs
from rookery.sources.scratch import materialize, new_scratch_path

REGULARIZATION = 0.001


def aggregate_training_counts(games: DataFrame) -> DataFrame:
    """Count the rated, finished games per outcome, rating gap and time class.

    The counts are sufficient statistics for the model and take at most about 24,000 rows, so the games
    are scanned once regardless of the number of iterations. One game with a zero rating gap is added
    per outcome as a prior, so every outcome has a nonzero probability.
    """
    prior = games.sparkSession.range(len(OUTCOMES), numPartitions=1).select(
        F.col("id").cast("int").alias("label"),
        F.lit(0).alias("gap"),
        F.lit(0).alias("class_number"),
    )
    examples = _build_examples(games).select(*prior.columns).unionByName(prior)
    return examples.groupBy(*prior.columns).agg(F.count("*").alias("games"))


def train_outcome_model(training_counts: DataFrame, path: str) -> None:
    """Fit a multinomial logistic regression to ``aggregate_training_counts`` output and save it at a new ``path``."""
    estimator = LogisticRegression(
        family="multinomial", weightCol="games", regParam=REGULARIZATION, tol=1e-5
    )
    estimator.fit(training_counts.withColumn("features", _feature_vector())).save(path)


def predict_outcomes(games: DataFrame, path: str) -> DataFrame:
    """Score the rated, finished games with the model saved at ``path``."""
    scored = LogisticRegressionModel.load(path).transform(
        _build_examples(games).withColumn("features", _feature_vector())
    )
    probabilities = vector_to_array(F.col("probability"))
    probability_columns = (
        probabilities[OUTCOMES.index(outcome)].alias(f"p_{outcome}")
        for outcome in ("win", "draw", "loss")
    )
    return scored.select("game_id", "outcome", *probability_columns)


def compute_log_losses(predictions: DataFrame, training_counts: DataFrame) -> DataFrame:
    """Compute the log loss of the model and of a baseline that always predicts the training class frequencies."""
    totals = {
        OUTCOMES[label]: count
        for label, count in training_counts.groupBy("label").sum("games").collect()
    }

    def log_loss(probabilities: dict[str, Column | float]) -> Column:
        true_class_probabilities = (
            F.when(F.col("outcome") == outcome, p)
            for outcome, p in probabilities.items()
        )
        return -F.avg(F.log(F.coalesce(*true_class_probabilities)))

    return predictions.agg(
        F.count("*").alias("games"),
        log_loss({outcome: F.col(f"p_{outcome}") for outcome in OUTCOMES}).alias(
            "model_loss"
        ),
        log_loss(
            {outcome: count / sum(totals.values()) for outcome, count in totals.items()}
        ).alias("baseline_loss"),
    )


def backtest_outcome_model(
    games: DataFrame, cutoff: datetime, folder: str
) -> DataFrame:
    """Train on the games before ``cutoff`` and predict the rest, saving the model and log losses to ``folder``."""
    is_before_cutoff = F.col("end_time") < timestamp_literal(cutoff)
    training_counts = materialize(
        aggregate_training_counts(games.filter(is_before_cutoff)), "cells"
    )
    train_outcome_model(training_counts, f"{folder}/model")
    predictions = materialize(
        predict_outcomes(games.filter(~is_before_cutoff), f"{folder}/model"),
        "predictions",
    )
    report_metrics(compute_log_losses(predictions, training_counts), folder)
    return predictions


def _build_examples(games: DataFrame) -> DataFrame:
    return games.filter(is_finished() & both_rated()).select(
        "game_id",
        "outcome",
        (F.array_position(F.lit(OUTCOMES), F.col("outcome")) - 1)
        .cast("int")
        .alias("label"),
        rating_gap(F.col("white_rating"), F.col("black_rating")).alias("gap"),
        F.zeroifnull(F.array_position(F.lit(TIME_CLASSES), F.col("time_class"))).alias(
            "class_number"
        ),
    )


def _feature_vector() -> Column:
    """Assemble the rating gap, its magnitude (equal players draw more), the Elo expectation and one-hot time class."""
    gap = F.col("gap")
    one_hot_classes = (
        (F.col("class_number") == number).cast("double")
        for number in range(1, len(TIME_CLASSES) + 1)
    )
    return array_to_vector(
        F.array(
            gap / RATING_SCALE,
            F.abs(gap) / RATING_SCALE,
            expected_score(gap),
            *one_hot_classes,
        )
    )


def query_outcome_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = defaults.HOLDOUT_START,
    folder: str | None = None,
) -> DataFrame:
    """Return outcome probabilities for games at or after the cutoff, using a model trained on earlier games."""
    folder = folder or new_scratch_path(spark, "outcome-model")
    return backtest_outcome_model(inputs.silver_games(spark, data_dir), cutoff, folder)
