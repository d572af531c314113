"""Projections that parse text once per row, regardless of how many filters and columns use the result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.json_values import allow_duplicate_keys, parse_object


def with_computed_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, such as parsed text, evaluating each once per row.

    Predicate pushdown copies a projected expression into every filter condition that references it.
    Spark does not push filters through a generator, so the columns are wrapped in one.
    """
    computed = F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
    return rows.select(
        *(name for name in rows.columns if name not in columns), computed
    )


def with_object(rows: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """Add ``parse_object(text, schema)`` as column ``name``."""
    allow_duplicate_keys(rows.sparkSession)
    return with_computed_once(rows, **{name: parse_object(text, schema)})
