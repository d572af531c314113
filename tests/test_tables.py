import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rookery.schemas import LONG, TEXT, build_schema
from rookery.sources import files, tables
from rookery.sources.scratch import delete_materialized, materialize, new_scratch_path
from rookery.sources.tables import Table
from tests.support import frame, values

SCHEMA = build_schema(name=TEXT, shelf=TEXT, amount=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, ["name"], part=F.col("shelf"))


@pytest.fixture
def rows(spark):
    return lambda *data: frame(
        spark, SCHEMA, [dict(zip(SCHEMA.names, row)) for row in data]
    )


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().collect() == []
    assert table.read().schema == SCHEMA


def test_upsert_matches_null_keys_and_moves_rows_between_partitions(table, rows):
    table.replace(rows(("a", "x", 1), (None, "y", 2), ("", "y", 3)))
    table.upsert(rows(("a", "y", 10), (None, "y", 20)))
    assert values(table.read()) == [("", "y", 3), ("a", "y", 10), (None, "y", 20)]
    assert table.read(["x"]).inputFiles() == []


def test_upsert_and_delete_rewrite_only_affected_files(table, rows):
    for row in (("a", "x", 1), ("b", "x", 2), ("c", "x", 3), ("d", "z", None)):
        table.append(rows(row))
    files_before = table.snapshot().files.keys()
    table.upsert(rows(("new", "z", 5), ("c", "x", 30)))
    assert len(files_before - table.snapshot().files.keys()) == 1
    assert values(
        table.lookup(rows(("c", None, None), ("absent", None, None))).rows
    ) == [("c", "x", 30)]
    table.delete(F.col("amount") == 1)
    assert len(files_before - table.snapshot().files.keys()) == 2
    assert values(table.read(), "name") == ["b", "c", "d", "new"]


@pytest.mark.parametrize("write", [Table.upsert, Table.append])
def test_small_files_are_compacted_after_repeated_writes(
    table, rows, monkeypatch, write
):
    monkeypatch.setattr(tables, "MAX_SMALL_WRITES", 2)
    for amount in range(4):
        write(table, rows((str(amount), "x", amount)))
    assert len(table.snapshot().files) == 2
    assert values(table.read(), "amount") == [0, 1, 2, 3]


def test_legacy_manifest_listing_directories_is_supported(table, rows):
    partition_dir = f"data/{'0' * 32}/part=x"
    rows(("a", "x", 1), ("b", "x", 2)).write.parquet(f"{table.path}/{partition_dir}")
    manifest = {
        "version": 1,
        "folders": {"x": [partition_dir]},
        "schema": SCHEMA.jsonValue(),
        "mark": None,
    }
    files.create_text(
        table.spark, f"{table.path}/versions/0000000001.json", json.dumps(manifest)
    )
    table.upsert(rows(("a", "x", 10)))
    assert values(table.read(), "amount") == [2, 10]


@pytest.mark.parametrize("write", [Table.upsert, Table.append])
def test_first_write_persists_initial_rows(table, rows, write):
    write(replace(table, initial=rows(("a", "x", 1))), rows(("b", "y", 2)))
    assert values(table.read()) == [("a", "x", 1), ("b", "y", 2)]


@pytest.mark.parametrize("write", [Table.upsert, Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(table, rows, write):
    table.replace(rows(("a", "x", 1)))
    failing_df = rows(("a", "x", 2), ("b", "x", 3)).withColumn(
        "amount", F.expr("if(amount = 3, raise_error('lost'), 2)")
    )
    with pytest.raises(Exception, match="lost"):
        write(table, failing_df)
    assert values(table.read()) == [("a", "x", 1)]


def test_read_snapshot_is_isolated_from_later_writes(table, rows):
    table.replace(rows(("a", "x", 1)))
    snapshot_df = table.read()
    table.upsert(rows(("a", "x", 2)))
    assert values(snapshot_df, "amount") == [1]


def test_obsolete_files_are_not_referenced_by_retained_versions(table, rows):
    table.replace(rows(("a", "x", 1), ("b", "y", 2)))
    table.upsert(rows(("a", "x", 10)))
    assert table.obsolete_files(kept_versions=2) == []

    (obsolete_file,) = table.obsolete_files(kept_versions=1)
    assert values(table.spark.read.parquet(obsolete_file)) == [("a", "x", 1)]
    assert not any(obsolete_file in path for path in table.read().inputFiles())


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "pointer")
    files.create_text(spark, path, "première")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "première"


def test_list_last_names_handles_glob_characters_in_directory_name(spark, tmp_path):
    directory = tmp_path / "odd [1] {a,b} *?"
    assert files.list_last_names(spark, str(directory), "*.json", 2) == []
    directory.mkdir()
    for name in [*(f"{i:03d}.json" for i in range(200)), "zz.pending"]:
        (directory / name).touch()
    assert files.list_last_names(spark, str(directory), "*.json", 2) == [
        "198.json",
        "199.json",
    ]


def test_delete_materialized_deletes_only_scratch_results(table, rows):
    materialized_df = materialize(rows(("a", "x", 1)), "rows")
    scratch_dir = Path.from_uri(materialized_df.inputFiles()[0]).parent
    delete_materialized(materialized_df)
    assert not scratch_dir.exists()

    table.replace(rows(("a", "x", 1)))
    with pytest.raises(KeyError):
        delete_materialized(table.read())


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    fake_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    fake_spark = SimpleNamespace(
        sparkContext=fake_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(fake_spark, "rows").startswith("hdfs:///shared/app/rows-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=fake_context, conf={}), "rows")
