"""Means and proportions computed without double rounding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def rounded_ratio(total: Column, count: Column, scale: int) -> Column:
    """Round ``total / count`` to ``scale`` decimal places, half away from zero; null if ``count`` is 0.

    ``avg`` returns a double or an already rounded decimal, and either can round the wrong way near
    a tie. This quotient keeps 16 decimal places, enough to round correctly for counts below 10^12.
    """
    return F.round(
        F.try_divide(total.cast("decimal(24,2)"), count.cast("decimal(13,0)")), scale
    )


def format_percent(ratio: Column) -> Column:
    """Format a decimal ratio between 0 and 1 as a percentage with one decimal place, such as ``50.0%``."""
    return F.concat(
        (ratio.cast("decimal(5,4)") * 100).cast("decimal(4,1)").cast("string"),
        F.lit("%"),
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the type that notebooks and dashboards expect."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
