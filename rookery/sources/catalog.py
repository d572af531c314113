"""Publish tables to the Spark catalog for SQL clients."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import SparkSession

from rookery.schemas import UPDATE_TIME_COLUMNS
from rookery.sources import files
from rookery.sources.tables import Table

_UTC_NOW_SQL = "convert_timezone('UTC', localtimestamp())"


def create_schema(spark: SparkSession, schema_name: str, location: str) -> None:
    """Create a catalog schema if it does not exist."""
    quoted_location = _quote_literal(files.qualify_path(spark, location))
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema_name)} LOCATION {quoted_location}"
    )


def publish_to_catalog(
    table: Table, schema_name: str, table_name: str, defaults: Mapping[str, str | int]
) -> None:
    """Publish the current rows of ``table`` as a typed catalog table, creating it if it does not exist.

    Clients can only insert into a catalog table backed by a single folder, so it points to a copy. The copy
    is rebuilt if ``table`` has changed and swapped in with a single catalog update. Rows inserted by clients
    are first merged into ``table``, skipping keys that already exist.
    """
    spark = table.spark
    catalog_copy = _get_catalog_copy(table)
    if inserted_files := _list_inserted_files(catalog_copy):
        table.insert_missing(
            spark.read.schema(catalog_copy.schema).parquet(*inserted_files)
        )
    if catalog_copy.snapshot().mark != (version := table.snapshot().version):
        catalog_copy.replace(table.read(), version)

    default_exprs = {
        name: _quote_literal(value) for name, value in defaults.items()
    } | dict.fromkeys(UPDATE_TIME_COLUMNS, _UTC_NOW_SQL)
    column_defs = [
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        + (
            f" DEFAULT {default_exprs[field.name]}"
            if field.name in default_exprs
            else ""
        )
        for field in catalog_copy.schema
    ]
    qualified_name = f"{_quote_identifier(schema_name)}.{_quote_identifier(table_name)}"
    location = _quote_literal(files.qualify_path(spark, _get_data_folder(catalog_copy)))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({', '.join(column_defs)}) USING parquet LOCATION {location}"
    )
    spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")


def is_published(table: Table) -> bool:
    """Return whether ``publish_to_catalog`` has ever created a copy of ``table``."""
    return _get_catalog_copy(table).snapshot().version > 0


def list_obsolete_copy_files(table: Table, retained_versions: int) -> list[str]:
    """List obsolete files from earlier copies of ``table`` created by ``publish_to_catalog``."""
    catalog_copy = _get_catalog_copy(table)
    return sorted(
        set(catalog_copy.obsolete_files(retained_versions))
        - _list_inserted_files(catalog_copy)
    )


def _get_catalog_copy(table: Table) -> Table:
    return Table(table.spark, f"{table.path}/sql", table.read().schema)


def _get_data_folder(catalog_copy: Table) -> str:
    return f"{catalog_copy.path}/{posixpath.dirname(next(iter(catalog_copy.snapshot().files)))}"


def _list_inserted_files(catalog_copy: Table) -> set[str]:
    if not (snapshot_files := catalog_copy.snapshot().files):
        return set()
    folder = _get_data_folder(catalog_copy)
    existing_files = {
        f"{folder}/{name}"
        for name in files.list_file_sizes(catalog_copy.spark, folder, ".parquet")
    }
    return existing_files - {f"{catalog_copy.path}/{name}" for name in snapshot_files}


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str | int) -> str:
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
