"""Reports across all players: game outcomes, hourly activity and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.functions.results import has_end_time, is_known_username
from rookery.functions.times import month_label, month_start
from rookery.operators.sides import explode_player_sides
from rookery.sources import inputs


def outcome_cube(games: DataFrame) -> DataFrame:
    """Aggregate games, players, results and duration for every combination of month, time class and rules.

    ``level`` is the grouping ID, which distinguishes subtotals from real nulls: it adds 4 if month is
    rolled up, 2 for time class and 1 for rules. Games are pre-aggregated per player because the cube
    expands each input row into eight.
    """
    dimensions = ["month", "time_class", "rules"]
    # Count each game on its White row; the Black row only contributes to the distinct player count.
    outcome = F.when(~F.col("is_black"), F.col("outcome"))
    minutes = F.when(
        ~F.col("is_black") & (F.col("duration_minutes") != 0), F.col("duration_minutes")
    )
    player_aggs = {
        "games": F.count_if(~F.col("is_black")),
        "white_wins": F.count_if(outcome == "win"),
        "black_wins": F.count_if(outcome == "loss"),
        "draws": F.count_if(outcome == "draw"),
        "minutes": F.sum(minutes),
        "timed_games": F.count(minutes),
    }
    return (
        explode_player_sides(
            games.withColumn("month", month_label(F.col("end_time"))),
            *dimensions,
            "duration_minutes",
        )
        .groupBy(*dimensions, "username")
        .agg(*(expr.alias(name) for name, expr in player_aggs.items()))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.count_distinct("username").alias("players"),
            *(F.sum(name).alias(name) for name in player_aggs),
        )
        .withColumn(
            "avg_duration_minutes",
            F.try_divide(F.col("minutes").cast("double"), "timed_games"),
        )
        .select(
            "level",
            *dimensions,
            "games",
            "players",
            "white_wins",
            "black_wins",
            "draws",
            "avg_duration_minutes",
        )
    )


def activity_by_hour(games: DataFrame) -> DataFrame:
    """Count games and players per time class, weekday (1 is Monday) and UTC hour, zero-filling empty hours."""
    hour_of_week = (F.weekday("end_time") * 24 + F.hour("end_time")).alias(
        "hour_of_week"
    )
    counts = F.struct(
        F.count_if(~F.col("is_black")).alias("games"),
        F.count_distinct("username").alias("players"),
    )
    activity_by_class = (
        explode_player_sides(
            games.filter(has_end_time() & F.isnotnull("time_class")),
            "time_class",
            hour_of_week,
        )
        .groupBy("time_class", "hour_of_week")
        .agg(counts.alias("counts"))
        .groupBy("time_class")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("hour_of_week", "counts"))
            ).alias("cells"),
            F.sum("counts.games").alias("class_games"),
        )
    )
    hourly_counts = F.col("cells")[F.col("hour_of_week")]
    return activity_by_class.withColumn(
        "hour_of_week", F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1)))
    ).select(
        "time_class",
        (F.floor(F.col("hour_of_week") / 24) + 1).cast("int").alias("weekday"),
        (F.col("hour_of_week") % 24).alias("hour"),
        F.zeroifnull(hourly_counts["games"]).alias("games"),
        F.zeroifnull(hourly_counts["players"]).alias("players"),
        (F.zeroifnull(hourly_counts["games"]) / F.col("class_games")).alias("share"),
    )


def cohort_retention(games: DataFrame) -> DataFrame:
    """Compute monthly retention and reactivations, with cohorts defined by each player's first active month.

    ``returned`` counts reactivated players: those who play again after being inactive in the previous month.
    """
    month_window = Window.partitionBy("username").orderBy("month")
    player_months = (
        explode_player_sides(
            games.filter(has_end_time()), month_start(F.col("end_time")).alias("month")
        )
        .filter(is_known_username("username"))
        .select("username", "month")
        .distinct()
        .withColumns(
            {
                "cohort": F.first("month").over(month_window),
                "is_back": F.lag("month").over(month_window)
                < F.add_months("month", -1),
            }
        )
    )
    months_since = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    )
    return (
        player_months.groupBy("cohort", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_players"),
            F.count_if("is_back").alias("returned"),
        )
        .withColumn(
            "cohort_size", F.max("active_players").over(Window.partitionBy("cohort"))
        )
        .select(
            month_label(F.col("cohort")).alias("cohort"),
            "months_since",
            "cohort_size",
            "active_players",
            (F.col("active_players") / F.col("cohort_size")).alias("retention"),
            "returned",
        )
    )


def query_outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals by month, time class and rules, with all subtotals."""
    return outcome_cube(inputs.silver_games(spark, data_dir))


def query_activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game activity by weekday and hour for each time class."""
    return activity_by_hour(inputs.silver_games(spark, data_dir))


def query_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for each monthly cohort of new players."""
    return cohort_retention(inputs.silver_games(spark, data_dir))
