"""Churn prediction for recently active players."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery import defaults
from rookery.functions.results import is_known_username
from rookery.functions.times import DAY_MICROS, timestamp_literal, micros_between
from rookery.models.quality import report_metrics
from rookery.operators.sides import explode_player_sides
from rookery.sources import inputs
from rookery.sources.scratch import materialize, new_scratch_path

# A player is active if they played in the past RECENT_DAYS, and churns if they do not play in the next HORIZON_DAYS.
RECENT_DAYS = 60
HORIZON_DAYS = 30
HISTORY_DAYS = 180

# Training snapshots are taken this many days before the cutoff, so their labels are already known.
TRAINING_DAYS_BACK = (30, 60, 90)
REGULARIZATION = 0.01

_COUNT_FEATURES = [
    "recent_games",
    "recent_days",
    "latest_games",
    "earlier_games",
    "earlier_days",
    "idle_days",
]


def build_churn_examples(
    games: DataFrame, cutoff: datetime, days_back: Sequence[int] = (0,)
) -> DataFrame:
    """Build activity features and a ``churned`` label for each player active ``days_back`` days before ``cutoff``."""
    day = F.floor(
        micros_between(timestamp_literal(cutoff), F.col("end_time")) / DAY_MICROS
    ).alias("day")
    daily_counts = (
        explode_player_sides(games, day)
        .filter(is_known_username("username"))
        .groupBy("username", "day")
        .count()
    )
    offset = F.col("day") + F.col("days_back")

    def games_in_window(start_day: int, end_day: int) -> Column:
        return F.when(offset.between(start_day, end_day - 1), F.col("count"))

    return (
        daily_counts.filter(
            F.col("day").between(
                -max(days_back) - HISTORY_DAYS, HORIZON_DAYS - min(days_back) - 1
            )
        )
        .withColumn("days_back", F.explode(F.lit(list(days_back))))
        .groupBy("username", "days_back")
        .agg(
            F.sum(games_in_window(-RECENT_DAYS, 0)).alias("recent_games"),
            F.count(games_in_window(-RECENT_DAYS, 0)).alias("recent_days"),
            F.sum(games_in_window(-HORIZON_DAYS, 0)).alias("latest_games"),
            F.sum(games_in_window(-HISTORY_DAYS, -RECENT_DAYS)).alias("earlier_games"),
            F.count(games_in_window(-HISTORY_DAYS, -RECENT_DAYS)).alias("earlier_days"),
            F.min(F.when(offset < 0, -offset)).alias("idle_days"),
            (F.count(games_in_window(0, HORIZON_DAYS)) == 0).alias("churned"),
        )
        .filter(F.isnotnull("recent_games"))
    )


def train_churn_model(games: DataFrame, cutoff: datetime, path: str) -> None:
    """Fit a logistic regression to the games before ``cutoff`` and save it at a new ``path``."""
    examples = build_churn_examples(
        games.filter(F.col("end_time") < timestamp_literal(cutoff)),
        cutoff,
        TRAINING_DAYS_BACK,
    )
    # Add one all-zero example per class as a prior, so the fit is defined even with little or no history.
    prior = games.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("churned")
    )
    training_data = materialize(
        examples.unionByName(prior, allowMissingColumns=True), "examples"
    ).select(_feature_vector(), F.col("churned").cast("double").alias("label"))
    LogisticRegression(regParam=REGULARIZATION).fit(training_data).save(path)


def predict_churn(games: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Score the players who are active at ``cutoff``. Later games are used only for the ``churned`` label."""
    scored = LogisticRegressionModel.load(path).transform(
        build_churn_examples(games, cutoff).select("*", _feature_vector())
    )
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "username", "recent_games", "churned", probability.alias("churn_probability")
    )


def evaluate_churn_predictions(predictions: DataFrame) -> DataFrame:
    """Compute calibration and ROC AUC for the model, and AUC for a baseline that ranks by fewest recent games.

    AUC is computed from player counts per score, with probabilities rounded to four decimal places.
    """
    scores = F.create_map(
        F.lit("model"),
        F.round("churn_probability", 4),
        F.lit("baseline"),
        -F.col("recent_games"),
    )
    churned, retained = F.col("left"), F.col("stayed")
    retained_below = (
        F.sum(retained).over(Window.partitionBy("ranking").orderBy("score"))
        - retained / 2
    )
    ranking_metrics = (
        predictions.select("*", F.explode(scores).alias("ranking", "score"))
        .groupBy("ranking", "score")
        .agg(
            F.count_if("churned").alias("left"),
            F.count_if(~F.col("churned")).alias("stayed"),
            F.sum("churn_probability").alias("expected"),
        )
        .withColumn("outranked", retained_below)
        .groupBy("ranking")
        .agg(
            F.sum(churned + retained).alias("players"),
            (F.sum(churned) / F.sum(churned + retained)).alias("churned_share"),
            (F.sum("expected") / F.sum(churned + retained)).alias("mean_probability"),
            F.try_divide(
                F.sum(churned * F.col("outranked")),
                F.sum(churned).cast("double") * F.sum(retained),
            ).alias("auc"),
        )
    )
    return ranking_metrics.agg(
        *(
            F.max(name).alias(name)
            for name in ("players", "churned_share", "mean_probability")
        ),
        *(
            F.max(F.when(F.col("ranking") == name, F.col("auc"))).alias(f"{name}_auc")
            for name in ("model", "baseline")
        ),
    )


def backtest_churn_model(games: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train and predict as of ``cutoff``, saving the model and its holdout metrics to ``folder``."""
    train_churn_model(games, cutoff, f"{folder}/model")
    predictions = materialize(
        predict_churn(games, cutoff, f"{folder}/model"), "predictions"
    )
    report_metrics(evaluate_churn_predictions(predictions), folder)
    return predictions


def _feature_vector() -> Column:
    return array_to_vector(
        F.array(*(F.log1p(F.zeroifnull(name)) for name in _COUNT_FEATURES))
    ).alias("features")


def query_churn_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = defaults.HOLDOUT_START,
    folder: str | None = None,
) -> DataFrame:
    """Return each recently active player's probability of playing no games in the 30 days from the cutoff."""
    folder = folder or new_scratch_path(spark, "churn-model")
    return backtest_churn_model(inputs.silver_games(spark, data_dir), cutoff, folder)
