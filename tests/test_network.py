"""Tests that compare the iterative graph jobs with Python reference implementations."""

import itertools
import logging
import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookery.network.groups import established_players, player_communities, player_pools
from rookery.network.strength import fit_bradley_terry, replay_monthly_elo
from rookery.network.wins import win_chain_distance, compute_win_pagerank
from rookery.operators import cascades
from rookery.operators.graphs import detect_hubs, with_endpoint_values
from rookery.operators.links import PartitionedEdges
from rookery.schemas import SILVER_SCHEMA
from rookery.sources import inputs
from tests.support import assert_same_rows, collect_by_key, frame, game, values

SCORES = {"win": 1.0, "draw": 0.5, "loss": 0.0}


@pytest.fixture(scope="module")
def rows():
    """Build a graph with a hub, random edges, a win chain, a band, a cycle, a win-farming pair and ineligible games."""
    rng = random.Random(5)
    players = [f"p{i}" for i in range(40)]
    pairings = [("Hub", name, rng.choice(list(SCORES))) for name in players * 3]
    pairings += [
        (*rng.sample(players, 2), rng.choice([*SCORES, None])) for _ in range(140)
    ]
    pairings += [
        (winner, loser, "win")
        for loser, winner in itertools.pairwise(["Hub", *"abcdef"])
    ]
    pairings += [
        (f"band{i}", f"band{i + offset}", "draw")
        for i in range(8)
        for offset in (1, 2, 3)
    ]
    pairings += [
        ("x", "y", "win"),
        ("y", "z", "win"),
        ("z", "x", "win"),
        ("x", "p1", "win"),
    ]
    pairings += [("Farmer", "", "win")] * 60 + [
        ("Hub", "Hub", "win"),
        ("unknown", "p1", "win"),
        ("q", "None", "loss"),
    ]
    end_times = [
        None,
        datetime(1969, 12, 31),
        datetime(2023, 1, 31, 23, 59),
        datetime(2023, 2, 1),
        datetime(2023, 5, 5),
    ]
    return [game(*pairing, end_time=rng.choice(end_times)) for pairing in pairings] + [
        game("v", "p2", rules="chess960")
    ]


@pytest.fixture(scope="module")
def games(spark, rows):
    return frame(spark, SILVER_SCHEMA, rows)


@pytest.fixture(params=["usual blocks", "small blocks around a crowded hub"])
def block_size(request, monkeypatch):
    if request.param != "usual blocks":
        monkeypatch.setattr(cascades, "BLOCK_ENDS", 30)
        request.getfixturevalue("cluster_like")


def sides(rows):
    """Yield (player, opponent, score, game) for both sides of each game, skipping self-play and placeholder names."""
    for row in rows:
        white = row["white_username"]
        black = row["black_username"]
        score = SCORES.get(row["outcome"])
        if white != black and not {white, black} & {"unknown", "None"}:
            yield white, black, score, row
            yield black, white, None if score is None else 1 - score, row


def get_scored_sides(rows):
    return [
        side
        for side in sides(rows)
        if side[2] is not None and side[3]["rules"] == "chess"
    ]


def expected_points(rating, opponent_rating):
    return 1 / (1 + 10 ** ((opponent_rating - rating) / 400))


@pytest.mark.usefixtures("cluster_like")
def test_hub_value_propagates_to_all_shards(spark):
    edges_df = spark.range(100).selectExpr(
        "if(id < 90, 'hub', 'other') AS source", "string(id) AS target"
    )
    with PartitionedEdges(edges_df, shard_edges=10) as partitioned_edges:
        messages_df = partitioned_edges.send(
            spark.createDataFrame(
                [("hub", 1), ("other", 2), ("alone", 3)], "node string, value int"
            )
        )
        assert values(messages_df, "node", "value") == sorted(
            (str(n), 1 if n < 90 else 2) for n in range(100)
        )
        assert (
            max(values(messages_df.groupBy(F.spark_partition_id()).count(), "count"))
            < 50
        )


@pytest.mark.usefixtures("cluster_like")
def test_skewed_join_spreads_hub_edges_across_partitions(spark):
    edges_df = spark.range(1, 3001).selectExpr(
        "id AS source", "if(id % 3 > 0, 0, id - 1) AS target"
    )
    nodes_df = spark.range(3001).selectExpr("id AS node", "-id AS value")
    joined_df = with_endpoint_values(edges_df, nodes_df, "value", detect_hubs(edges_df))
    assert (
        joined_df.filter("source_value = -source AND target_value = -target").count()
        == 3000
    )
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 1000
    )


def test_pagerank_matches_exact_solution(games, rows):
    wins = [
        (player, opponent) for player, opponent, score, _ in sides(rows) if score == 1
    ]
    names = sorted(set(itertools.chain(*wins)))
    win_counts = Counter(winner for winner, _ in wins)
    loss_counts = Counter(loser for _, loser in wins)
    transition_matrix = np.array(
        [
            [0 if loss_counts[loser] else 1 / len(names) for loser in names]
            for _ in names
        ]
    )
    for winner, loser in wins:
        transition_matrix[names.index(winner), names.index(loser)] += (
            1 / loss_counts[loser]
        )
    expected = np.linalg.solve(
        np.eye(len(names)) - 0.85 * transition_matrix,
        np.full(len(names), 0.15 / len(names)),
    )

    actual = values(compute_win_pagerank(games))
    assert [row[:3] for row in actual] == [
        (name, win_counts[name], loss_counts[name]) for name in names
    ]
    assert [row[3] for row in actual] == pytest.approx(expected, rel=0.001)


@pytest.mark.parametrize("target", ["Hub", "nobody"])
@pytest.mark.usefixtures("block_size")
def test_win_chains_are_shortest_paths(games, rows, target):
    wins = [
        (player, opponent) for player, opponent, score, _ in sides(rows) if score == 1
    ]
    shortest_paths = {target: (0, None)}
    for _ in wins:
        for winner, loser in wins:
            if loser in shortest_paths:
                candidate = shortest_paths[loser][0] + 1, loser
                shortest_paths[winner] = min(
                    shortest_paths.get(winner, candidate), candidate
                )
    expected = [
        (name, *shortest_paths.get(name, (None, None)))
        for name in set(itertools.chain(*wins))
    ]
    assert_same_rows(values(win_chain_distance(games, target)), expected)


def test_bradley_terry_expected_points_match_observed_points(games, rows):
    fitted = collect_by_key(fit_bradley_terry(games), "username")
    assert set(fitted) == {side[0] for side in get_scored_sides(rows)}
    for name, player in fitted.items():
        player_sides = [side for side in get_scored_sides(rows) if side[0] == name]
        assert (player.games, player.points) == (
            len(player_sides),
            sum(side[2] for side in player_sides),
        )
        opponent_strengths = [fitted[side[1]].strength for side in player_sides] + [
            1500,
            1500,
        ]
        expected = sum(
            expected_points(player.strength, strength)
            for strength in opponent_strengths
        )
        assert expected == pytest.approx(player.points + 1, rel=0.02)


def test_elo_replay_matches_monthly_reference(games, rows):
    results_by_month = defaultdict(lambda: defaultdict(list))
    for player, opponent, score, row in get_scored_sides(rows):
        if row["end_time"]:
            results_by_month[f"{row['end_time']:%Y-%m}"][player].append(
                (opponent, score)
            )
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month, results_by_player in sorted(results_by_month.items()):
        start_ratings = ratings.copy()
        for name, results in results_by_player.items():
            points = sum(score for _, score in results)
            predicted = sum(
                expected_points(start_ratings[name], start_ratings[opponent])
                for opponent, _ in results
            )
            ratings[name] += min(20, 700 / len(results)) * (points - predicted)
            expected.append(
                (name, month, len(results), points, start_ratings[name], ratings[name])
            )
    assert_same_rows(values(replay_monthly_elo(games)), expected)


@pytest.mark.usefixtures("block_size")
def test_k_core_matches_iterative_peeling(games, rows):
    adjacency = defaultdict(set)
    for player, opponent, *_ in sides(rows):
        adjacency[player].add(opponent)
    core = set(adjacency)
    while low_degree_nodes := {
        name for name in core if len(adjacency[name] & core) < 5
    }:
        core -= low_degree_nodes
    assert 0 < len(core) < sum(len(opponents) >= 5 for opponents in adjacency.values())
    expected = [
        (name, len(opponents), len(opponents & core), name in core)
        for name, opponents in adjacency.items()
    ]
    assert values(established_players(games)) == sorted(expected)


def test_long_chain_is_one_connected_component(spark):
    chain = [game(f"n{i:03d}", f"n{i + 1:03d}") for i in range(300)]
    pools_df = player_pools(
        frame(
            spark,
            SILVER_SCHEMA,
            [*chain, game("b", "a"), game("a", "unknown"), game("unknown", "n005")],
        )
    )
    pool_sizes_df = pools_df.groupBy("pool", "pool_players", "pool_games").count()
    assert values(pool_sizes_df) == [("a", 2, 1, 2), ("n000", 301, 300, 301)]


def test_shortest_paths_and_k_core_converge_on_high_diameter_graph(spark, monkeypatch):
    # Limit the block size so the graph spans multiple blocks.
    monkeypatch.setattr(cascades, "BLOCK_ENDS", 12_000)
    band_rows = [
        game(f"n{i + offset:04d}", f"n{i:04d}")
        for i in range(3000)
        for offset in (1, 2, 3)
    ]
    games_df = frame(spark, SILVER_SCHEMA, band_rows)
    shortest_paths = collect_by_key(win_chain_distance(games_df, "n0000"), "username")
    assert all(
        shortest_paths[f"n{i:04d}"][1:] == (-(-i // 3), f"n{i - 3:04d}")
        for i in range(3, 3003)
    )
    assert set(values(established_players(games_df), "core_opponents", "in_core")) == {
        (0, False)
    }


def test_cliques_linked_by_bridges_form_separate_communities(spark):
    cliques = [[f"{prefix}{i}" for i in range(6)] for prefix in "abcd"]
    clique_games = [
        game(*pair) for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    bridge_games = [
        game(left[0], right[1]) for left, right in itertools.pairwise(cliques)
    ]
    actual = collect_by_key(
        player_communities(
            frame(spark, SILVER_SCHEMA, [*clique_games, *bridge_games, game("y", "x")])
        ),
        "username",
    )
    assert {name: row.community for name, row in actual.items()} == {
        name: clique[0] for clique in [*cliques, ["x", "y"]] for name in clique
    }
    assert actual["a0"][2:] == (6, 6, 5 / 6, 30 / 31)


def test_ring_communities_merge_until_modularity_stops_improving(spark, caplog):
    ring = [game(f"n{i}", f"n{(i + 1) % 1600}") for i in range(1600)]
    with caplog.at_level(logging.INFO, "rookery"):
        sizes = Counter(
            values(player_communities(frame(spark, SILVER_SCHEMA, ring)), "community")
        ).values()
    assert "level 5 " in caplog.text
    # Modularity peaks at 0.95, with 40 communities of 40 consecutive players.
    assert sum((size - 1) / 1600 - (size / 1600) ** 2 for size in sizes) > 0.945


def test_community_modularity_is_comparable_to_greedy_baseline(spark, small_data):
    games_df = inputs.silver_games(spark, small_data)
    weights = Counter(
        side[:2]
        for side in sides(row.asDict() for row in games_df.drop("pgn").collect())
    )
    names = sorted({player for player, _ in weights})
    edge_fractions = (
        np.array([[weights[source, target] for target in names] for source in names])
        / weights.total()
    )
    modularity_matrix = edge_fractions - np.outer(
        edge_fractions.sum(axis=0), edge_fractions.sum(axis=0)
    )

    communities = np.array(
        [
            community
            for _, community in values(
                player_communities(games_df), "username", "community"
            )
        ]
    )
    actual_modularity = modularity_matrix[communities[:, None] == communities].sum()
    while (gains := np.triu(modularity_matrix, 1)).max() > 0:
        i, j = np.unravel_index(gains.argmax(), gains.shape)
        modularity_matrix[i] += modularity_matrix[j]
        modularity_matrix[:, i] += modularity_matrix[:, j]
        modularity_matrix = np.delete(np.delete(modularity_matrix, j, 0), j, 1)
    assert actual_modularity >= 0.97 * np.trace(modularity_matrix)
