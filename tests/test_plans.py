"""Tests for the physical plan properties that determine performance on large tables."""

import re

import pytest

from rookery.operators.archives import extract_game_occurrences
from rookery.operators.cleaning import parse_and_validate_documents, select_valid_games
from rookery.operators.gold import player_stats
from rookery.operators.keyed import join_on_keys
from rookery.operators.links import PartitionedEdges
from rookery.reports.player import (
    get_best_wins,
    best_wins_all_players,
    build_time_class_report,
)
from rookery.schemas import SILVER_SCHEMA
from rookery.session import settings
from rookery.sources import inputs
from tests.support import RUN_TIME, frame, game

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def games(spark, small_data):
    return inputs.silver_games(spark, small_data)


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan_text, operator_name):
    """Return the detail section of each matching operator in a formatted plan."""
    return re.findall(
        rf"^\(\d+\) {operator_name}\b.*?(?=^$)", plan_text, re.MULTILINE | re.DOTALL
    )


def test_gold_uses_one_column_pruned_scan_and_one_shuffle(plan, games):
    plan_text = plan(player_stats(games))
    (scan,) = steps(plan_text, "Scan parquet")
    assert "pgn" not in scan and len(steps(plan_text, "Exchange")) == 1
    assert "partial_count" in plan_text and "SortAggregate" not in plan_text


def test_cleaning_parses_once_without_shuffle_or_python_udf(plan, spark, small_data):
    plan_text = plan(
        select_valid_games(
            parse_and_validate_documents(inputs.raw_games(spark, small_data), RUN_TIME)
        )
    )
    assert plan_text.count("parseJson") == 1
    assert "Exchange" not in plan_text and "Python" not in plan_text


def test_response_bodies_are_never_shuffled(plan, spark, small_data):
    plan_text = plan(
        extract_game_occurrences(inputs.archive_responses(spark, small_data))
    )
    (shuffle,) = steps(plan_text, "Exchange")
    assert (
        "body" not in shuffle
        and plan_text.count("parseJson") == 1
        and "from_json" not in plan_text
    )


def test_player_filter_is_pushed_down_to_scan(plan, games):
    assert "EqualTo(source_username,ann)" in plan(build_time_class_report(games, "ann"))
    assert "StringStartsWith(source_username,ANN)" in plan(get_best_wins(games, "ann"))


@pytest.mark.parametrize(
    ("asked", "stored"),
    [
        ("ann", "aNN"),
        ("Kai", "\N{KELVIN SIGN}ai"),
        ("i\u0307z", "İz"),
        ("Éa", "éA"),
        ("", ""),
    ],
)
def test_pushed_down_filter_matches_all_case_variants(spark, asked, stored):
    games = frame(
        spark,
        SILVER_SCHEMA,
        [game(stored, source_username=stored), game("other", source_username="other")],
    )
    assert get_best_wins(games, asked).count() == 1


def test_best_wins_are_limited_before_any_shuffle(plan, games):
    assert "TakeOrderedAndProject" in plan(get_best_wins(games, "ann"))
    assert any(
        "Partial" in step
        for step in steps(plan(best_wins_all_players(games)), "WindowGroupLimit")
    )


def test_reusing_partitioned_edges_shuffles_only_nodes(plan, spark):
    with PartitionedEdges(
        spark.range(1000).selectExpr("id % 50 AS source", "id AS target"),
        shard_edges=100,
    ) as edges:
        nodes_df = spark.range(50).selectExpr("id AS node", "id AS value")
        assert edges.send(nodes_df).count() == 1000
        plan_text = plan(edges.send(nodes_df))
    (shuffle,) = [
        step for step in steps(plan_text, "Exchange") if "ENSURE_REQUIREMENTS" in step
    ]
    assert "target" not in shuffle


def test_aqe_splits_skewed_partition_when_joining_aggregates(plan, spark):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 997), 5) AS key", "uuid()"
    )
    skew_conf = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "skewJoin.skewedPartitionFactor": "2",
    }
    aqe_conf = skew_conf | {"advisoryPartitionSizeInBytes": "100k"}
    with settings(
        spark, {f"spark.sql.adaptive.{name}": value for name, value in aqe_conf.items()}
    ):
        joined_df = join_on_keys(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 200_000
        assert "skew=true" in plan(joined_df)
