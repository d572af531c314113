"""Request parameters: apply defaults, validate, and derive the player-month and archive path."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import defaults
from rookery.sources import inputs


def pad_month(month: Column) -> Column:
    """Zero-pad the month to two characters without truncating longer values."""
    return F.lpad(month, F.greatest(F.length(month), F.lit(2)), "0")


def period(year: Column, month: Column) -> Column:
    """Build the ``year-month`` label. Neither component is validated against the calendar."""
    return F.concat(year, F.lit("-"), pad_month(month))


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Apply the defaults to each request and derive its ``period`` and ``archive_path``.

    A null parameter is treated as omitted and takes its default. An empty string makes the request
    invalid, leaving its period and path null. Whitespace and case are preserved.
    """
    username = F.col("username")
    year = F.col("year")
    month = F.col("month")
    is_valid = F.col("valid")
    path = F.concat_ws("/", F.lit("/player"), username, F.lit("games"), year, month)
    return (
        requests.select("request_id", "username", "year", "month")
        .fillna(
            {
                "username": defaults.USERNAME,
                "year": defaults.YEAR,
                "month": defaults.MONTH,
            }
        )
        .withColumn("valid", (username != "") & (year != "") & (month != ""))
        .withColumn("month", F.when(month == "", month).otherwise(pad_month(month)))
        .withColumns(
            {
                "period": F.when(is_valid, period(year, month)),
                "archive_path": F.when(is_valid, path),
            }
        )
    )


def get_requested_months(normalized_requests: DataFrame) -> DataFrame:
    """Return the distinct player-months of the valid requests."""
    key_cols = F.col("username").alias("source_username"), F.col("period").alias(
        "source_period"
    )
    return normalized_requests.filter("valid").select(*key_cols).distinct()


def query_normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with defaults applied, a validity flag and the archive path to fetch."""
    return normalize_requests(inputs.archive_requests(spark, data_dir))
