"""Tests that evaluate the models on held-out games and small synthetic datasets with known results."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookery.defaults import HOLDOUT_START
from rookery.models import recommendations
from rookery.models.churn import backtest_churn_model
from rookery.models.fair_play import SIGNALS, fair_play_anomalies
from rookery.models.outcome import backtest_outcome_model
from rookery.models.quality import read_metrics
from rookery.models.recommendations import recommend_openings
from rookery.models.repertoires import (
    query_similar_repertoires,
    find_similar_repertoires,
)
from rookery.models.segments import FEATURES, player_segments
from rookery.operators.keyed import top_per_key
from rookery.queries import discover_queries
from rookery.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from rookery.sources import inputs
from rookery.sources.tables import Table
from rookery.statements import statement
from tests.support import (
    assert_same_rows,
    collect_by_key,
    document,
    frame,
    game,
    run_sql,
    stored,
    values,
)

EARLIER = datetime(2023, 11, 1)


@pytest.fixture(scope="module")
def games(spark, large_data):
    return inputs.silver_games(spark, large_data)


def area_under_curve(scores, is_positive):
    scores = np.array(scores)
    is_positive = np.array(is_positive)
    return (1 + np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean()) / 2


def played(name, *openings):
    return [
        game(name, "unknown", pgn=f'[ECO "{opening}"]', end_time=EARLIER)
        for opening in openings
    ]


def test_outcome_model_beats_class_prior_baseline(spark, games, tmp_path):
    predictions = backtest_outcome_model(games, HOLDOUT_START, str(tmp_path)).collect()
    probabilities = np.array([row[2:] for row in predictions])
    assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(1)

    metrics = read_metrics(spark, str(tmp_path))
    assert metrics["games"] == len(predictions) > 300
    assert metrics["model_loss"] == pytest.approx(
        -np.log([row[f"p_{row.outcome}"] for row in predictions]).mean()
    )
    assert metrics["model_loss"] < 0.9 * metrics["baseline_loss"]


@pytest.mark.parametrize("training_games", [0, 20])
def test_unseen_outcome_has_nonzero_probability(spark, tmp_path, training_games):
    holdout_rows = [
        game(outcome="draw", game_id="scored"),
        game(outcome=None),
        game(white_rating=0),
        game(end_time=None),
    ]
    rows = [game(end_time=EARLIER) for _ in range(training_games)] + holdout_rows
    (prediction,) = backtest_outcome_model(
        frame(spark, SILVER_SCHEMA, rows), HOLDOUT_START, str(tmp_path)
    ).collect()
    assert prediction.game_id == "scored" and min(prediction[2:]) > 0


def test_churn_model_meets_auc_threshold_without_data_leakage(
    spark, games, large_data, tmp_path
):
    predictions_df = backtest_churn_model(games, HOLDOUT_START, str(tmp_path / "all"))
    labels_sql = f"""SELECT username, count(*) FILTER (end_time < '2023-12-01') AS recent, max(end_time) < '2023-12-01'
                 FROM ({statement("sides")})
                 WHERE end_time >= '2023-10-02' AND end_time < '2023-12-31' AND username NOT IN ('unknown', 'None')
                 GROUP BY username HAVING recent > 0"""
    assert_same_rows(
        values(predictions_df.drop("churn_probability")),
        run_sql(large_data, labels_sql)[1],
    )

    _, recent_games, churned, probabilities = zip(*predictions_df.collect())
    model_auc = area_under_curve(probabilities, churned)
    baseline_auc = 1 - area_under_curve(recent_games, churned)
    assert model_auc >= max(0.7, baseline_auc - 0.02)
    assert np.mean(probabilities) == pytest.approx(np.mean(churned), abs=0.15)
    metrics = read_metrics(spark, str(tmp_path / "all"))
    assert (metrics["model_auc"], metrics["baseline_auc"]) == pytest.approx(
        (model_auc, baseline_auc), abs=0.001
    )

    without_holdout_df = backtest_churn_model(
        games.filter("end_time < '2023-12-01'"),
        HOLDOUT_START,
        str(tmp_path / "earlier"),
    )
    assert_same_rows(
        *(
            values(df, "username", "churn_probability")
            for df in (without_holdout_df, predictions_df)
        )
    )


def test_segments_are_compact_and_centroids_are_saved(spark, games, tmp_path):
    centroids_table = Table(spark, str(tmp_path / "centres"))
    players = np.array(
        values(player_segments(games, centroids_table), *FEATURES, "segment")
    )
    points = players[:, :-1]
    segments = players[:, -1].astype(int)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert np.array(values(centroids_table.read(), "segment", *FEATURES))[
        :, 1:
    ] == pytest.approx(centroids)

    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 0.45 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_fewer_profiles_than_segments(spark, tmp_path):
    rows = [game(time_class=None if i else "rapid") for i in range(10)] + [
        game("Cy", "Ann", "aborted")
    ]
    segments_df = player_segments(
        frame(spark, SILVER_SCHEMA, rows), Table(spark, str(tmp_path / "centres"))
    )
    assert values(segments_df.drop("segment")) == [
        ("Ann", 0, 0, 0.1, 0, 1, 0),
        ("Bob", 0, 0, 0.1, 0, 0, 0),
    ]


def test_recommends_unplayed_openings_with_hit_rate_comparable_to_popularity_baseline(
    spark, games, large_data, tmp_path
):
    train_openings = defaultdict(set)
    holdout_openings = defaultdict(set)
    openings_sql = f"SELECT username, eco, end_time FROM ({statement('opening_sides')}) WHERE end_time IS NOT NULL"
    for name, opening, end_time in run_sql(large_data, openings_sql)[1]:
        (train_openings if end_time < HOLDOUT_START else holdout_openings)[name].add(
            opening
        )
    player_counts = Counter(
        opening for openings in train_openings.values() for opening in openings
    )
    popular_openings = sorted(
        player_counts, key=lambda opening: (-player_counts[opening], opening)
    )

    recommended = values(
        recommend_openings(games, HOLDOUT_START, str(tmp_path / "all"))
    )
    model_recs = defaultdict(list)
    for name, _, opening in recommended:
        model_recs[name].append(opening)
    assert set(model_recs) == {
        name for name, openings in train_openings.items() if len(openings) >= 3
    }
    for name, openings in model_recs.items():
        unplayed = player_counts.keys() - train_openings[name]
        assert len(openings) == len(set(openings) & unplayed) == min(5, len(unplayed))

    baseline_recs = {
        name: [
            opening
            for opening in popular_openings
            if opening not in train_openings[name]
        ][:5]
        for name in model_recs
    }
    eval_players = [
        name for name in model_recs if holdout_openings[name] - train_openings[name]
    ]
    hit_rates = [
        np.mean(
            [bool(holdout_openings[name] & set(recs[name])) for name in eval_players]
        )
        for recs in (model_recs, baseline_recs)
    ]
    assert model_recs != baseline_recs and hit_rates[0] >= 0.9 * hit_rates[1]
    assert list(read_metrics(spark, str(tmp_path / "all")).values()) == pytest.approx(
        [len(eval_players), *hit_rates]
    )

    without_holdout_df = recommend_openings(
        games.filter("end_time < '2023-12-01'"),
        HOLDOUT_START,
        str(tmp_path / "earlier"),
    )
    assert values(without_holdout_df) == recommended


def test_recommendations_fall_back_to_popular_openings(spark, tmp_path):
    rows = (
        played("Ann", *"ABC")
        + played("Bob", *"ABCDEFG")
        + played("Cy", *"HIJ")
        + played("Dee", *"AB")
    )
    self_play_rows = [row | {"black_username": row["white_username"]} for row in rows]
    recs_by_player = defaultdict(str)
    for name, _, opening in values(
        recommend_openings(
            frame(spark, SILVER_SCHEMA, self_play_rows), HOLDOUT_START, str(tmp_path)
        )
    ):
        recs_by_player[name] += opening
    assert recs_by_player == {"Ann": "DEFGH", "Bob": "HIJ", "Cy": "ABCDE"}


def test_recommender_learns_from_long_tail_openings(spark, tmp_path):
    interactions = [(f"fan{i}-{j}", f"A{i:04d}") for i in range(2000) for j in range(5)]
    interactions += [(name, f"Z{i}") for name in ("Bob", "Cy", "Dee") for i in range(8)]
    interactions += [("Ann", f"Z{i}") for i in range(3)]
    rows = [
        game(name, name, pgn=f'[ECO "{opening}"]', end_time=EARLIER)
        for name, opening in interactions
    ]
    recommended_df = recommend_openings(
        frame(spark, SILVER_SCHEMA, rows), HOLDOUT_START, str(tmp_path)
    )
    assert values(recommended_df.filter("username = 'Ann'"), "eco") == [
        "Z3",
        "Z4",
        "Z5",
        "Z6",
        "Z7",
    ]


@pytest.mark.parametrize("players", [150, 600])
def test_recommender_returns_exact_top_k_with_bounded_scores_per_task(
    spark, tmp_path, monkeypatch, players
):
    interactions = np.random.default_rng(3).random((players, 30)).argsort(axis=1) < 4
    interactions = interactions[:, np.argsort(-interactions.sum(axis=0))].astype(int)
    cooccurrence = interactions.T @ interactions
    norms = np.sqrt(cooccurrence.diagonal())
    scores = np.where(
        interactions,
        -1,
        interactions @ np.round(cooccurrence / norms[:, None] / norms * 10**9),
    )
    top_openings = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    scores_per_task = []

    def spy_top_per_key(df, *ranking_args):
        scores_per_task.extend(
            values(df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return top_per_key(df, *ranking_args)

    monkeypatch.setattr(recommendations, "top_per_key", spy_top_per_key)
    monkeypatch.setattr(recommendations, "SCORES_PER_TASK", 1000)
    rows = [
        game(f"p{n:03d}", f"p{n:03d}", pgn=f'[ECO "A{k:02d}"]', end_time=EARLIER)
        for n, k in np.argwhere(interactions)
    ]
    recommended = values(
        recommend_openings(
            frame(spark, SILVER_SCHEMA, rows), HOLDOUT_START, str(tmp_path)
        )
    )
    assert recommended == [
        (f"p{n:03d}", index + 1, f"A{k:02d}")
        for (n, index), k in np.ndenumerate(top_openings)
    ]
    assert sum(scores_per_task) == (scores > 0).sum() and max(scores_per_task) <= 1500


def test_approx_nearest_neighbours_are_close_to_exact(spark, large_data):
    repertoires_sql = f"""SELECT username, list(DISTINCT colour || eco) AS entries FROM ({statement("opening_sides")})
                   WHERE username NOT IN ('unknown', 'None') GROUP BY username HAVING len(entries) >= 10"""
    repertoires = {
        name: set(entries) for name, entries in run_sql(large_data, repertoires_sql)[1]
    }

    def jaccard_similarity(left, right):
        return len(repertoires[left] & repertoires[right]) / len(
            repertoires[left] | repertoires[right]
        )

    actual = collect_by_key(query_similar_repertoires(spark, large_data), "username")
    assert {name: row.entries for name, row in actual.items()} == {
        name: len(entries) for name, entries in repertoires.items()
    }
    for name, row in actual.items():
        assert row.neighbour != name and row.similarity == jaccard_similarity(
            name, row.neighbour
        )
    max_similarity = {
        name: max(
            jaccard_similarity(name, other) for other in repertoires if other != name
        )
        for name in repertoires
    }
    assert (
        np.mean(
            [
                actual[name].similarity >= max_similarity[name] - 0.1
                for name in repertoires
            ]
        )
        >= 0.95
    )


@pytest.mark.usefixtures("cluster_like")
def test_identical_repertoires_match_and_single_player_has_no_neighbour(spark):
    identical_rows = [row for i in range(30) for row in played(f"copy{i}", *range(10))]
    neighbours_df = find_similar_repertoires(
        frame(
            spark,
            SILVER_SCHEMA,
            identical_rows + played("Odd", *range(5, 15)) + played("Few", 1, 2),
        )
    )
    assert values(neighbours_df.groupBy("similarity").count()) == [
        (1 / 3, 1),
        (1.0, 30),
    ]
    assert values(
        find_similar_repertoires(frame(spark, SILVER_SCHEMA, played("Ann", *range(10))))
    ) == [("Ann", 10, None, 0.0)]


def test_engine_assisted_account_has_highest_anomaly_score(spark):
    rng = random.Random(11)
    games, documents = [], []
    for name in ["Assisted", *(f"honest{i}" for i in range(40))]:
        is_assisted = name == "Assisted"
        for game_index in range(20):
            remaining_seconds = 600 - np.cumsum(
                [5 if is_assisted else rng.choice([1, 2, 5, 20]) for _ in range(12)]
            )
            moves = " ".join(
                f"e4 {{[%clk 0:{seconds // 60:02d}:{seconds % 60:02d}]}} e5"
                for seconds in remaining_seconds
            )
            rating = 1300 + (10 * game_index if is_assisted else rng.randrange(-20, 20))
            game_fields = {
                "pgn": f'[TimeControl "600"]\n\n{moves}',
                "end_time": EARLIER + timedelta(hours=game_index),
            }
            outcome = "win" if is_assisted else rng.choice(["win", "loss"])
            games.append(
                game(
                    name,
                    f"{name}-{game_index}",
                    outcome,
                    white_rating=rating,
                    black_rating=rating,
                    **game_fields,
                )
            )
            accuracy = 97 if is_assisted else rng.gauss(70, 8)
            documents.append(
                stored(
                    document(
                        white_username=name,
                        accuracies={"white": accuracy, "black": "n/a"},
                    )
                )
            )

    games.append(game("Unrated", "unknown", "aborted", white_rating=0))
    scored_df = fair_play_anomalies(
        frame(spark, SILVER_SCHEMA, games), frame(spark, BRONZE_SCHEMA, documents)
    )
    assert values(
        scored_df.filter("level IS NULL"), "username", "games", "anomaly_score"
    ) == [("Unrated", 0, 0.0)]
    top, runner_up, *others = sorted(
        scored_df.collect(), key=lambda row: -row.anomaly_score
    )
    assert len(others) == 39 + 41 * 20 + 1 and not any(row.flagged for row in others)
    assert (top.username, top.flagged) == (
        "Assisted",
        True,
    ) and top.anomaly_score > 3 * runner_up.anomaly_score
    assert all(top[f"{signal}_z"] > 2 for signal in SIGNALS)


@pytest.mark.parametrize(
    "name", ["outcome_model", "churn_model", "player_segments", "fair_play_anomalies"]
)
def test_models_return_finite_values_on_edge_case_data(spark, awkward_data, name):
    rows = discover_queries()[name](spark, awkward_data).collect()
    assert len({row[0] for row in rows}) == len(rows) > 0
    assert np.isfinite(
        [value for row in rows for value in row if isinstance(value, float)]
    ).all()
