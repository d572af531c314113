"""Opening recommendations using item-based collaborative filtering.

Two openings are similar if largely the same players choose them, and a player is recommended the
openings most similar to their own. Similarity is stored as a sparse table over all openings. Short lists
are padded from the popularity ranking, so every player gets a full list if enough unplayed openings exist.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import defaults
from rookery.functions.results import has_end_time, is_standard
from rookery.functions.times import timestamp_literal
from rookery.models.quality import report_metrics
from rookery.openings.records import with_opening
from rookery.operators.keyed import top_per_key
from rookery.operators.ordered import OrderedRows
from rookery.operators.sides import explode_player_sides
from rookery.operators.skew import salted_join
from rookery.sources import inputs
from rookery.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)

RECOMMENDATIONS = 5
MIN_OPENINGS = 3

# Approximate number of scores a task aggregates, one per (player, candidate opening) pair.
SCORES_PER_TASK = 250_000

# Similarity is stored as a fixed-point integer so that sums and ties do not depend on summation order.
_SIMILARITY_SCALE = 10**9


def recommend_openings(
    games: DataFrame, cutoff: datetime, folder: str, top_k: int = RECOMMENDATIONS
) -> DataFrame:
    """Recommend ``top_k`` unplayed openings to each player, training on the games before ``cutoff``.

    Holdout hit rates for the model and a popularity baseline are saved to ``folder``.
    """
    choices = materialize(_get_player_openings(games, cutoff), "choices")
    catalogue, catalogue_metrics = materialize_with_metrics(
        _rank_by_popularity(choices), "catalogue", openings=F.count("*")
    )
    is_eligible = F.size("played") >= MIN_OPENINGS
    players, player_metrics = materialize_with_metrics(
        _build_repertoires(choices, catalogue),
        "players",
        eligible=F.count_if(is_eligible),
    )

    eligible = players.filter(is_eligible)
    similarities = _compute_opening_similarity(players)
    num_blocks = _estimate_block_count(
        similarities, player_metrics["eligible"], catalogue_metrics["openings"]
    )
    eligible = eligible.join(
        _get_top_similar_openings(eligible, similarities, top_k, num_blocks),
        "username",
        "left",
    )
    similar = F.coalesce("alike", F.array())
    unplayed = F.array_except(F.sequence(F.lit(0), F.size("played") + top_k), "played")
    popular = F.filter(unplayed, lambda rank: rank < catalogue_metrics["openings"])
    top_k_columns = {
        "model": F.slice(F.array_union(similar, popular), 1, top_k),
        "baseline": F.slice(popular, 1, top_k),
    }
    recommendations = materialize(
        eligible.withColumns(top_k_columns), "recommendations"
    )

    hit_rates = (
        F.avg(F.arrays_overlap(name, "adopted").cast("int")).alias(f"{name}_hit_rate")
        for name in top_k_columns
    )
    report_metrics(
        recommendations.filter("is_testable").agg(
            F.count("*").alias("testable_players"), *hit_rates
        ),
        folder,
    )
    exploded = recommendations.select(
        "username", F.posexplode("model").alias("index", "rank")
    )
    with_eco = salted_join(exploded, catalogue, ["rank"], ["username"])
    return with_eco.select("username", (F.col("index") + 1).alias("place"), "eco")


def _get_player_openings(games: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each player's distinct openings; ``is_known`` marks those they played before the cutoff."""
    sides = explode_player_sides(
        with_opening(games.filter(is_standard() & has_end_time())), "eco", "end_time"
    )
    return sides.groupBy("username", "eco").agg(
        (F.min("end_time") < timestamp_literal(cutoff)).alias("is_known")
    )


def _rank_by_popularity(choices: DataFrame) -> DataFrame:
    """Assign each ``eco`` played before the cutoff a zero-based ``rank`` by descending player count."""
    openings = (
        choices.filter("is_known").groupBy("eco").agg((-F.count("*")).alias("rarity"))
    )
    ranked = OrderedRows.of(openings, [], ["rarity", "eco"]).with_preceding(
        sums={"rank": F.lit(1)}
    )
    return ranked.rows.select("eco", F.col("rank").cast("int"))


def _build_repertoires(choices: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Collect, per player, the ranks of the openings ``played`` before the cutoff and ``adopted`` after it."""
    is_known, rank = F.col("is_known"), F.col("rank")
    return (
        choices.join(catalogue, "eco", "left")
        .groupBy("username")
        .agg(
            F.collect_list(F.when(is_known, rank)).alias("played"),
            F.collect_list(F.when(~is_known, rank)).alias("adopted"),
            F.bool_or(~is_known).alias("is_testable"),
        )
    )


def _compute_opening_similarity(players: DataFrame) -> DataFrame:
    """Compute cosine similarity over players for each pair of openings (``rank``, ``other``) sharing a player."""
    cooccurrences = players.select(
        F.explode("played").alias("rank"), "played"
    ).withColumn("other", F.explode("played"))
    pairs = pair_counts = materialize(
        cooccurrences.groupBy("rank", "other").count(), "shared-players"
    )
    for name in ("rank", "other"):
        pairs = pairs.join(
            pair_counts.filter("rank = other")
            .select("rank", "count")
            .toDF(name, f"{name}_players"),
            name,
        )
    cosine = F.col("count") / F.sqrt("rank_players") / F.sqrt("other_players")
    similarity = F.round(cosine * _SIMILARITY_SCALE).cast("bigint")
    return pairs.select("rank", "other", "rank_players", similarity.alias("likeness"))


def _estimate_block_count(similarities: DataFrame, players: int, openings: int) -> int:
    """Estimate the number of player blocks needed to keep each within ``SCORES_PER_TASK``.

    A player has at most one score per opening. With sparse similarities, the number of summed terms is a tighter bound.
    """
    num_terms = similarities.agg(F.zeroifnull(F.sum("rank_players"))).first()[0]
    return min(players * openings, num_terms) // SCORES_PER_TASK + 1


def _get_top_similar_openings(
    players: DataFrame, similarities: DataFrame, top_k: int, num_blocks: int
) -> DataFrame:
    """Return, in ``alike``, up to ``top_k`` unplayed openings most similar to each player's ``played`` openings.

    Spark sizes tasks by input bytes, but the scores far outnumber the input rows. Players are therefore
    hash-partitioned into ``num_blocks`` blocks, and each task gets one block with the similarities of its openings.
    Every later key includes the block, so scores are aggregated and ranked within the partition without a shuffle.
    """
    block = F.pmod(F.xxhash64("username"), F.lit(num_blocks)).cast("int")
    partitioned = players.select(
        block.alias("block"), "username", "played"
    ).repartitionById(num_blocks, "block")
    played = partitioned.select("block", "username", F.explode("played").alias("rank"))
    block_openings = (
        played.select("block", "rank").distinct().repartition(num_blocks, "rank")
    )
    # Both joins fan out. Sort-merge joins keep the output rows in their assigned partitions.
    block_similarities = block_openings.join(
        similarities.repartition(num_blocks, "rank").hint("merge"), "rank"
    )
    scores = (
        played.join(
            block_similarities.repartitionById(num_blocks, "block").hint("merge"),
            ["block", "rank"],
        )
        .groupBy("block", "username", "other")
        .agg(
            F.sum("likeness").alias("score"),
            F.bool_or(F.col("rank") == F.col("other")).alias("is_played"),
        )
    )
    top_openings = top_per_key(
        scores.filter("NOT is_played"),
        ["block", "username"],
        [F.desc("score"), "other"],
        top_k,
    )
    sorted_openings = F.sort_array(F.collect_list(F.struct("place", "other")))
    return (
        top_openings.groupBy("block", "username")
        .agg(sorted_openings["other"].alias("alike"))
        .drop("block")
    )


def query_opening_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = defaults.HOLDOUT_START,
    folder: str | None = None,
) -> DataFrame:
    """Recommend five openings for each player to try next."""
    folder = folder or new_scratch_path(spark, "recommendations")
    return recommend_openings(inputs.silver_games(spark, data_dir), cutoff, folder)
