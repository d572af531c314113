"""Tests that compare sketch-based estimates with exact results."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from rookery.openings.repeats import query_approx_frequent_lines
from rookery.reports.estimates import (
    RATING_QUANTILES,
    active_players,
    update_activity_summaries,
    estimate_active_players,
    query_approx_active_players,
    query_approx_rating_quantiles,
)
from rookery.sources.tables import Table
from rookery.statements import statement
from tests.support import collect_by_key, run_sql, values


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_player_estimates_are_within_tolerance(spark, data_dir):
    players_by_day = defaultdict(set)
    games_by_day = defaultdict(set)
    activity_sql = f"SELECT end_time::DATE, username, game_id FROM ({statement('sides')}) WHERE end_time IS NOT NULL"
    for day, username, game_id in run_sql(data_dir, activity_sql)[1]:
        players_by_day[day].add(username)
        games_by_day[day].add(game_id)

    estimates = collect_by_key(query_approx_active_players(spark, data_dir), "day")
    assert {day: row.games for day, row in estimates.items()} == {
        day: len(ids) for day, ids in games_by_day.items()
    }
    for day, row in estimates.items():
        monthly_players = set().union(
            *(players_by_day[day - timedelta(days=offset)] for offset in range(30))
        )
        assert row.daily_players == pytest.approx(len(players_by_day[day]), rel=0.03)
        assert row.monthly_players == pytest.approx(len(monthly_players), rel=0.03)


def test_incremental_loads_merge_into_bounded_size_summaries(spark, tmp_path):
    summaries = Table(spark, str(tmp_path / "activity"))
    for start_id, day in [(0, 1), (30_000, 1), (60_000, 2)]:
        columns = ["string(id) AS white_username", "'' AS black_username"]
        columns.append(f"TIMESTAMP_NTZ '2024-01-0{day}' AS end_time")
        unused_columns = ["0 AS white_rating", "0 AS black_rating", "'win' AS outcome"]
        update_activity_summaries(
            summaries,
            spark.range(start_id, start_id + 50_000).selectExpr(
                *columns, *unused_columns
            ),
        )

    first_day, second_day = values(
        active_players(summaries.read()).drop("day").orderBy("day")
    )[::-1]
    assert first_day == pytest.approx((100_000, 80_001, 80_001), rel=0.03)
    assert second_day == pytest.approx((50_000, 50_001, 110_001), rel=0.03)
    assert estimate_active_players(
        summaries.read(), date(2024, 1, 2), date(2024, 1, 9)
    ) == pytest.approx(50_001, rel=0.03)
    assert max(map(len, values(summaries.read(), "players"))) < 17_000


def test_rating_quantile_rank_error_is_within_one_percent(spark, data_dir):
    ratings_sql = f"""SELECT strftime(end_time, '%Y-%m'), time_class, list(rating) FROM ({statement("sides")})
                 WHERE rating > 0 AND end_time IS NOT NULL AND time_class IS NOT NULL GROUP BY ALL"""
    exact_ratings = {
        (month, time_class): ratings
        for month, time_class, ratings in run_sql(data_dir, ratings_sql)[1]
    }
    estimates = query_approx_rating_quantiles(spark, data_dir).collect()
    assert {(row.month, row.time_class): row.ratings for row in estimates} == {
        key: len(exact_ratings[key]) for key in exact_ratings
    }
    for row in estimates:
        ratings = exact_ratings[row.month, row.time_class]
        for column, quantile in RATING_QUANTILES.items():
            assert row[column] in ratings
            assert sum(rating < row[column] for rating in ratings) <= (
                quantile + 0.01
            ) * len(ratings)
            assert sum(rating <= row[column] for rating in ratings) >= (
                quantile - 0.01
            ) * len(ratings)


def test_approx_frequent_lines_include_all_frequent_and_exclude_rare(spark, data_dir):
    exact_counts = dict(run_sql(data_dir, statement("exact_line_counts"))[1])
    total = sum(exact_counts.values())
    estimates = collect_by_key(query_approx_frequent_lines(spark, data_dir), "line")
    assert (
        set(estimates)
        >= {line for line, count in exact_counts.items() if count >= 0.0002 * total}
        != set()
    )
    for line, row in estimates.items():
        assert row.total_runs == total
        assert exact_counts[line] >= 0.0001 * total
        assert abs(row.occurrences - exact_counts[line]) <= 0.00005 * total
