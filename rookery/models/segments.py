"""K-means segmentation of regular players by time class preference and results."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.results import is_finished
from rookery.operators.sides import explode_player_sides
from rookery.schemas import TIME_CLASSES
from rookery.sources import inputs
from rookery.sources.scratch import materialize_with_metrics, new_scratch_path
from rookery.sources.tables import Table
from rookery.threads import run_concurrently

SEGMENTS = 5
MIN_GAMES = 10

# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)

# (column, value) pairs. Each feature is the share of a player's games in which the column equals the value.
_FEATURE_SPECS = [
    *(("time_class", name) for name in TIME_CLASSES),
    ("outcome", "win"),
    ("outcome", "draw"),
]
FEATURES = [f"{value}_share" for _, value in _FEATURE_SPECS]


def build_player_profiles(games: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Compute ``FEATURES`` for each player with at least ``min_games`` finished games."""
    shares = (
        (F.count_if(F.col(column) == value) / F.count("*")).alias(f"{value}_share")
        for column, value in _FEATURE_SPECS
    )
    return (
        explode_player_sides(games.filter(is_finished()), "time_class")
        .groupBy("username")
        .agg(F.count("*").alias("games"), *shares)
        .filter(F.col("games") >= min_games)
        .drop("games")
    )


def player_segments(
    games: DataFrame, centroid_table: Table, num_segments: int = SEGMENTS
) -> DataFrame:
    """Assign each regular player's profile a ``segment``, and save each segment's size and centroid."""
    profiles, metrics = materialize_with_metrics(
        build_player_profiles(games), "profiles", players=F.count("*")
    )
    if metrics["players"]:
        training_data = profiles.withColumn(
            "features", array_to_vector(F.array(*FEATURES))
        )
        # The default solver fails if there are fewer distinct profiles than segments.
        estimators = [
            KMeans(
                k=num_segments,
                seed=seed,
                maxIter=200,
                solver="row",
                predictionCol="segment",
            )
            for seed in SEEDS
        ]
        models = run_concurrently(
            games.sparkSession,
            *(partial(estimator.fit, training_data) for estimator in estimators),
        )
        segmented = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(training_data)
            .drop("features")
        )
    else:
        segmented = profiles.withColumn("segment", F.lit(0))
    means = (F.avg(name).alias(name) for name in FEATURES)
    centroid_table.replace(
        segmented.groupBy("segment").agg(F.count("*").alias("players"), *means)
    )
    return segmented


def query_player_segments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return every regular player's profile and segment."""
    centroid_table = Table(spark, folder or new_scratch_path(spark, "segment-centres"))
    return player_segments(inputs.silver_games(spark, data_dir), centroid_table)
