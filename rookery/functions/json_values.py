"""Helpers for reading loosely typed JSON with Spark's variant type.

A variant distinguishes a missing field (SQL null) from a JSON null and 1500 from ``"1500"``,
which validation and merging both depend on.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

VARIANT_MAP_TYPE = "map<string,variant>"

# Maps the first three letters of a variant's Spark type name to its JSON type name.
_JSON_TYPES = """map(
    'STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
    'BOO', 'boolean', 'VOI', 'null', 'OBJ', 'object', 'ARR', 'array')"""

_EMPTY_VALUES = ["null", "0", "0.0", "-0.0", "false", '""', "[]", "{}"]
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.E-]*|[^"\d-]+'
# Captures the text before the next number that is not a plain 64-bit integer, then the number itself.
_LOSSY_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d{1,18}+(?![\d.eE]))*+)(-?\d[\d.eE+-]*+)'
)

# Sentinels inserted into JSON text during parsing. They are random to avoid collisions with the data.
_FRAME, _END_MARK, _NUMBER_MARK = (f"m{uuid.uuid4().hex[-16:]}" for _ in range(3))


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value.

    Spark offers this only as a session setting and reads it at execution time, so it is not restored.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object as ``schema``, a struct or map of variants; null if ``text`` is not a JSON object."""

    def unwrap(parsed: Column) -> Column:
        is_complete = get_field(parsed, f"{_FRAME}[1].{_END_MARK}").isNotNull()
        return F.when(is_complete, F.try_variant_get(parsed, f"$.{_FRAME}[0]", schema))

    return let(F.try_parse_json(_wrap_in_array(text)), unwrap)


def parse_typed(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object as a struct of ``fields_ddl``; null for any other input or on a field type mismatch.

    Cheaper than ``parse_object``, but treats a JSON null as missing and accepts any value in a string field.
    """
    schema = (
        f"{_FRAME} array<struct<{fields_ddl}, `{_END_MARK}`: boolean>>, fault string"
    )

    def unwrap(parsed: Column) -> Column:
        is_complete = parsed["fault"].isNull() & F.get(parsed[_FRAME], 1)[_END_MARK]
        return F.when(is_complete, parsed[_FRAME][0].dropFields(_END_MARK))

    return let(
        F.from_json(
            _wrap_in_array(text),
            schema,
            _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "fault"},
        ),
        unwrap,
    )


def quote_numbers(text: Column) -> Column:
    """In valid JSON, replace numbers that a parser might round or reformat with sentinel-prefixed strings."""
    return F.regexp_replace(text, _LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_MARK}$2"')


def unquote_numbers(text: Column) -> Column:
    """Undo ``quote_numbers``, restoring every number exactly as it was written."""
    return F.regexp_replace(text, f'"{_NUMBER_MARK}([^"]*+)"', "$1")


def is_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON object."""
    return parse_typed(text, "url: string").isNotNull()


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``; SQL null if missing."""
    return F.try_element_at(
        F.expr(_JSON_TYPES), F.substring(F.schema_of_variant(value), 1, 3)
    )


def get_field(value: Column, name: str) -> Column:
    """Return an object's field as a variant; null if it is missing or ``value`` is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def string_value(value: Column) -> Column:
    """Return the value of a JSON string; null for any other type."""
    return F.when(json_type(value) == "string", value.try_cast("string"))


def number_value(value: Column) -> Column:
    """Return a JSON number as a double; null for any other type."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def is_empty(value: Column) -> Column:
    """Check whether the value is missing, null, 0, false or an empty string, array or object."""
    return value.isNull() | F.to_json(value).isin(_EMPTY_VALUES)


def canonicalise_json(json_text: Column) -> Column:
    """Normalise a variant's ``to_json`` output so that equal values serialise identically.

    That output already has sorted keys and consistent whitespace and escaping. Only numbers
    written with an exponent still differ: ``1e3`` is serialised as ``1000.0``.
    """

    def normalise_number(token: Column) -> Column:
        decimal_value = token.try_cast("decimal(38,18)")
        decimal_text = F.to_json(decimal_value.cast("variant"))
        is_double = token.rlike(r"^-?\d+\.(0|\d+E-?\d+)$")
        return F.when(
            is_double & (decimal_value.cast("double") == token.try_cast("double")),
            decimal_text,
        ).otherwise(token)

    tokens = F.regexp_extract_all(json_text, F.lit(_TOKEN_PATTERN), 0)
    may_contain_double = ~json_text.startswith('"') & json_text.rlike(r"\dE|\.0(?!\d)")
    return F.when(
        may_contain_double, F.array_join(F.transform(tokens, normalise_number), "")
    ).otherwise(json_text)


def _wrap_in_array(text: Column) -> Column:
    """Wrap JSON in an array so trailing text is an error; Spark's parsers otherwise stop after the first value."""
    return F.concat(
        F.lit(f'{{"{_FRAME}":['), text, F.lit(f',{{"{_END_MARK}":true}}]}}')
    )
