"""Test ratings, optimisation and ML models against brute-force references or held-out weeks."""

import itertools
import math
import random
from collections import Counter, defaultdict
from operator import itemgetter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorebook.analytics.lineups import best_lineup
from scorebook.functions.stat_lists import stat_column_names
from scorebook.models import networks, predictions, similar_drafts, strength
from scorebook.models.archetypes import ARCHETYPE_STATS
from scorebook.plans import draft, matchups, players, rosters
from scorebook.sources.store import LeagueStore
from tests.brute_force import number
from tests.support import (
    append_tables,
    as_dicts,
    as_tuples,
    assert_same_rows,
    run_reference_sql,
    read_stored_rows,
)


def group_by_key(rows, *key_columns):
    groups = defaultdict(list)
    for row in as_dicts(rows):
        groups[itemgetter(*key_columns)(row)].append(row)
    return groups


def best_lineup_total(slots, candidates):
    """Return the maximum total from filling `slots` with `(points, eligible_slots)` candidates."""
    totals = {tuple(sorted(slots)): 0}
    for points, eligible_slots in candidates:
        for open_slots, subtotal in list(totals.items()):
            for slot in set(eligible_slots) & set(open_slots):
                index = open_slots.index(slot)
                remaining = open_slots[:index] + open_slots[index + 1 :]
                totals[remaining] = max(
                    totals.get(remaining, -math.inf), subtotal + points
                )
    return totals[()]


@given(
    st.lists(
        st.tuples(
            st.integers(-9, 9),
            st.sampled_from("abcd-"),
            st.sets(st.sampled_from("abcd")),
        ),
        max_size=9,
    )
)
def test_best_lineup_is_optimal(roster):
    slots = [slot for _, slot, _ in roster if slot != "-"]
    ranked = sorted(
        ((points, [slot, *other_slots]) for points, slot, other_slots in roster),
        reverse=True,
    )
    lineup = best_lineup(slots, [eligible_slots for _, eligible_slots in ranked])
    assert len(set(lineup)) == len(slots)
    assert sum(ranked[player][0] for player in lineup) == best_lineup_total(
        slots, ranked
    )


def test_optimal_lineups(spark, data_dir):
    key_columns = ("league_key", "team_key", "week")
    expected = []
    for team_week, roster in group_by_key(
        run_reference_sql("scored_rosters", data_dir), *key_columns
    ).items():
        if starters := [row for row in roster if row["starter"]]:
            candidates = [
                (r["points"], [r["pos"], *(r["eligible_pos"] or [])]) for r in roster
            ]
            best_points = best_lineup_total(
                [row["pos"] for row in starters], candidates
            )
            actual_points = sum(row["points"] for row in starters)
            expected.append(
                dict(zip(key_columns, team_week))
                | {
                    "slots": len(starters),
                    "actual_points": float(actual_points),
                    "best_points": float(best_points),
                    "missed_points": float(best_points - actual_points),
                }
            )
    assert_same_rows(rosters.optimal_lineups(spark, data_dir), expected, tolerance=0)


def test_elo_ratings(spark, data_dir, small_batches):
    expected = []
    for league_id, games in group_by_key(
        run_reference_sql("owner_results", data_dir), "league_id"
    ).items():
        game_counts = Counter(game["owner"] for game in games)
        history = [dict.fromkeys(game_counts, 1500.0)]
        for _, week_games in sorted(group_by_key(games, "league_key", "week").items()):
            before, after = history[-1], dict(history[-1])
            for game in week_games:
                odds = 10 ** ((before[game["opponent"]] - before[game["owner"]]) / 400)
                after[game["owner"]] += 20 * (
                    "LTW".index(game["result"]) / 2 - 1 / (1 + odds)
                )
            history.append(after)
        assert np.mean(list(history[-1].values())) == pytest.approx(1500)
        expected += [
            {
                "league_id": league_id,
                "owner": owner,
                "games": count,
                "rating": history[-1][owner],
                "peak_rating": max(ratings[owner] for ratings in history),
            }
            for owner, count in game_counts.items()
        ]
    assert_same_rows(matchups.owner_elo_ratings(spark, data_dir), expected)


def reference_ratings(data_dir):
    regular_season = [
        row
        for row in as_dicts(run_reference_sql("team_results", data_dir))
        if row["regular"]
    ]
    for league, games in group_by_key(regular_season, "league_key").items():
        teams = sorted({game["team_key"] for game in games})
        matrix = np.eye(len(teams))
        margins = np.zeros(len(teams))
        for game in games:
            team = teams.index(game["team_key"])
            opponent = teams.index(game["opponent_key"])
            matrix[team, [team, opponent]] += [1, -1]
            margins[team] += float(game["scored"] - game["conceded"])
        for index, solution in enumerate(np.linalg.solve(matrix, margins)):
            yield {
                "league_key": league,
                "team_key": teams[index],
                "games": int(matrix[index, index] - 1),
                "mean_margin": margins[index] / (matrix[index, index] - 1),
                "rating": 100 + solution,
            }


def test_schedule_adjusted_ratings(spark, data_dir, small_batches):
    assert_same_rows(
        matchups.schedule_adjusted_ratings(spark, data_dir), reference_ratings(data_dir)
    )


def test_ratings_match_reference_for_leagues_above_task_limit(spark, tmp_path):
    games = [("big", "a", "b", "9"), ("big", "b", "c", "30"), ("small", "a", "b", "4")]
    scores = [
        {"league_key": league, "week": week, "matchup_pos": 0, "winner_key": team_1}
        | {
            "team_1_key": team_1,
            "team_2_key": team_2,
            "team_1_act": points,
            "team_2_act": "1",
        }
        for week, (league, team_1, team_2, points) in enumerate(games)
    ]
    data_dir = append_tables(tmp_path, scores=scores)
    actual = strength.compute_schedule_adjusted_ratings(
        LeagueStore(spark, data_dir).scores, 2
    )
    assert_same_rows(actual, reference_ratings(data_dir))


def test_connected_components_on_long_chain_and_large_star(spark, small_batches):
    chain = random.Random(1).sample(range(3000), 3000)
    edges = [*itertools.pairwise(chain), *((5000, leaf) for leaf in range(3000, 5000))]
    labels_df = networks.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    components = [
        sorted(row["node"] for row in rows)
        for rows in group_by_key(labels_df, "component").values()
    ]
    assert sorted(components) == [list(range(3000)), list(range(3000, 5001))]


def test_scoring_rules(spark, data_dir, small_batches):
    expected = []
    for league, rows in group_by_key(
        run_reference_sql("current_player_weeks", data_dir), "league_key"
    ).items():
        stat_lines = [
            {stat["stat_id"]: number(stat["value"]) for stat in row["stats"]}
            | {0: row["points"]}
            for row in rows
            if row["points"] is not None
            and row["stats"]
            and all(
                s and s["stat_id"] and number(s["value"]) is not None
                for s in row["stats"]
            )
        ]
        stats = pd.DataFrame(stat_lines, dtype=float).fillna(0)
        targets = np.append(stats.pop(0), np.zeros(stats.shape[1]))
        ridge_matrix = np.vstack([stats, math.sqrt(0.001) * np.eye(stats.shape[1])])
        for stat_id, weight in zip(stats, np.linalg.lstsq(ridge_matrix, targets)[0]):
            if nonzero_count := np.count_nonzero(stats[stat_id]):
                expected.append(
                    {
                        "league_key": league,
                        "stat_id": stat_id,
                        "lines": nonzero_count,
                        "weight": weight,
                    }
                )
    assert_same_rows(
        players.learn_scoring_rules(spark, data_dir), expected, tolerance=1e-6
    )


def test_approx_player_reach_is_within_tolerance(spark, data_dir):
    rows_by_player = group_by_key(read_stored_rows(data_dir, "rosters"), "player_key")
    estimates = as_dicts(rosters.approx_player_reach(spark, data_dir))
    assert sorted(row["player_key"] for row in estimates) == sorted(rows_by_player)
    for row in estimates:
        team_count = len(
            group_by_key(rows_by_player[row["player_key"]], "league_key", "manager_key")
        )
        assert row["teams"] == pytest.approx(team_count, rel=0.05, abs=2)
        assert row["weeks"] == len(
            group_by_key(rows_by_player[row["player_key"]], "week")
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    points_by_key = defaultdict(list)
    for row in as_dicts(run_reference_sql("scored_rosters", data_dir)):
        position = (row["eligible_pos"] or [None])[0]
        if position is not None and row["reported_points"] is not None:
            points_by_key[row["league_key"].split(".l.")[0], position].append(
                float(row["points"])
            )
    actual = group_by_key(
        players.approx_points_quantiles(spark, data_dir), "game_id", "position"
    )
    assert set(actual) == set(points_by_key)
    for key, (row,) in actual.items():
        points = np.array(points_by_key[key])
        assert row["value_count"] == len(points)
        for percentile in (10, 50, 90, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in points
            assert (points < estimate).mean() <= percentile / 100 + 0.005
            assert (points <= estimate).mean() >= percentile / 100 - 0.005


def test_similar_drafts_approximate_exact_nearest_neighbours(spark, data_dir):
    drafts = defaultdict(set)
    for row in as_dicts(run_reference_sql("current_draft", data_dir)):
        if row["team_key"] and row["player_key"]:
            drafts[row["league_key"], row["team_key"]].add(row["player_key"])

    def jaccard(team, other):
        return len(drafts[team] & drafts[other]) / len(drafts[team] | drafts[other])

    actual = {}
    matches_df = draft.similar_drafts(spark, data_dir)
    for team, (row,) in group_by_key(matches_df, "league_key", "team_key").items():
        other = row["other_league_key"], row["other_team_key"]
        assert other[0] != team[0]
        assert row["shared_players"] == len(drafts[team] & drafts[other])
        assert row["similarity"] == jaccard(team, other) >= 0.2
        actual[team] = row["similarity"]
    best_scores = {
        t: max(jaccard(t, other) for other in drafts if other[0] != t[0])
        for t in drafts
    }
    near_optimal = [
        actual.get(team, 0) >= 0.8 * score
        for team, score in best_scores.items()
        if score >= 0.2
    ]
    assert np.mean(near_optimal) > 0.95


def test_similar_drafts_are_independent_of_partitioning_and_batch_size(
    spark, usual_dir, configure
):
    picks_df = spark.createDataFrame(run_reference_sql("current_draft", usual_dir))
    search_options = {"orderings": 2, "neighbours": 3}
    expected = as_dicts(draft.similar_drafts(spark, usual_dir, **search_options))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    actual = similar_drafts.similar_drafts(
        picks_df.repartition(7), block_rows=4, **search_options
    )
    assert_same_rows(actual, expected)


def test_many_identical_drafts_all_get_an_exact_match(spark):
    picks_df = spark.range(3000 * 5).selectExpr(
        "string(id div 5) AS league_key",
        "'t' AS team_key",
        "string(id % 5) AS player_key",
    )
    assert (
        as_tuples(similar_drafts.similar_drafts(picks_df), "similarity")
        == [(1.0,)] * 3000
    )


def test_archetype_clustering_converges(spark, data_dir):
    stats_by_player = (
        run_reference_sql("player_week_stats", data_dir)
        .to_pandas()
        .groupby("player_key")
    )
    means = stats_by_player[stat_column_names(ARCHETYPE_STATS)].mean()
    features = ((means - means.mean()) / means.std(ddof=0)).fillna(0)
    actual = players.player_archetypes(spark, data_dir).toPandas()
    actual = actual.set_index("player_key").sort_index()
    assert actual["lines"].to_dict() == stats_by_player.size().to_dict()
    assert set(actual["cluster"]) <= set(range(6))

    def compute_distances(clusters):
        return np.linalg.norm(
            features - features.groupby(clusters).transform("mean"), axis=1
        )

    np.testing.assert_allclose(
        actual["distance"], compute_distances(actual["cluster"]), atol=1e-9
    )
    centroids = features.groupby(actual["cluster"]).mean().to_numpy()
    min_distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert (actual["distance"] <= min_distances + 1e-9).mean() >= 0.99
    assert (actual["distance"] ** 2).sum() <= (
        compute_distances(features.idxmax(axis=1)) ** 2
    ).sum() + 1e-6


def test_win_probability_beats_projected_favourite_baseline(spark, usual_dir):
    finished = run_reference_sql("finished_matchups", usual_dir).to_pandas()
    holdout = finished.dropna(subset=["team_1_proj", "team_2_proj"]).query("week > 10")
    actual = matchups.win_probability_model(spark, usual_dir).toPandas()
    games = holdout.merge(
        actual, on=["league_key", "week", "matchup_pos"], validate="1:1"
    )
    assert len(games) == len(holdout) == len(actual)
    outcome = np.where(games.winner.isna(), 0.5, games.winner == games.team_1_key)
    np.testing.assert_array_equal(games.outcome, outcome)
    baseline = 0.5 + 0.1 * np.sign(
        (games.team_1_proj - games.team_2_proj).astype(float)
    )
    assert games.probability.between(0, 1).all()
    assert ((games.probability - outcome) ** 2).mean() < (
        (baseline - outcome) ** 2
    ).mean()


def test_forecast_beats_running_mean_baseline(spark, usual_dir):
    key_columns = ["league_key", "player_key", "week"]
    weeks = (
        run_reference_sql("current_player_weeks", usual_dir)
        .to_pandas()[[*key_columns, "points"]]
        .dropna()
    )
    weeks = weeks.astype({"points": float}).sort_values(key_columns)
    history = weeks.groupby(key_columns[:2]).points
    weeks["baseline"] = (history.cumsum() - weeks.points) / history.cumcount()
    holdout = weeks[(history.cumcount() >= 3) & (weeks.week > 10)]
    actual = players.points_forecast(spark, usual_dir).toPandas()
    assert_same_rows(
        actual.drop(columns="forecast").to_dict("records"), holdout.to_dict("records")
    )
    assert np.isfinite(actual.forecast).all()
    mse = {
        name: ((actual[name] - actual.points) ** 2).mean()
        for name in ("forecast", "baseline")
    }
    assert mse["forecast"] < mse["baseline"]


def area_under_curve(scores, is_positive):
    ranks = scores.rank()[is_positive]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (~is_positive).sum()


def drop_cases(data_dir):
    """Yield scored roster rows after week 9 with a `dropped` label, if next week's roster exists."""
    weekly_rosters = group_by_key(
        run_reference_sql("scored_rosters", data_dir), "league_key", "team_key", "week"
    )
    for (league, team, week), roster in weekly_rosters.items():
        if week > 9 and (next_roster := weekly_rosters.get((league, team, week + 1))):
            next_player_keys = {row["player_key"] for row in next_roster}
            yield from (
                row | {"dropped": row["player_key"] not in next_player_keys}
                for row in roster
            )


def test_drop_risk_labels(spark, odd_dir):
    columns = ("league_key", "team_key", "week", "player_key", "dropped")
    actual = as_dicts(rosters.drop_risk_model(spark, odd_dir))
    assert as_tuples(actual, *columns) == as_tuples(drop_cases(odd_dir), *columns)
    assert all(0 <= row["risk"] <= 1 for row in actual)


def test_drop_risk_beats_low_points_baseline(spark, usual_dir):
    expected = pd.DataFrame(drop_cases(usual_dir))
    actual = rosters.drop_risk_model(spark, usual_dir).toPandas()
    joined = expected.merge(actual, validate="1:1")
    assert len(joined) == len(expected) == len(actual)
    baseline_auc = area_under_curve(-joined.points.astype(float), joined.dropped)
    assert area_under_curve(joined.risk, joined.dropped) > baseline_auc


@pytest.mark.parametrize("prediction", ["probability", "forecast", "risk"])
def test_predictions_do_not_leak_future_data(spark, odd_dir, prediction):
    store = LeagueStore(spark, odd_dir)

    def predict(offset):
        def perturb(df, column, first_week):
            delta = F.when(F.col("week") >= first_week, offset).otherwise(0)
            return df.withColumn(column, F.col(column) + delta)

        if prediction == "probability":
            result_df = predictions.predict_win_probability(
                perturb(store.scores, "team_1_act", 11)
            )
        elif prediction == "forecast":
            weeks_df = perturb(store.player_weeks, "points", 11)
            result_df = predictions.forecast_points(weeks_df, store.rosters)
        else:
            result_df = predictions.predict_drop_risk(
                store.rosters, perturb(store.player_weeks, "points", 12)
            )
        return as_dicts(result_df.where("week = 11").drop("points"))

    baseline = predict(0)
    assert baseline
    assert_same_rows(predict(50), baseline, tolerance=1e-6)


def test_recommended_swaps_gain_points_in_held_out_weeks(spark, usual_dir):
    recommendations = as_dicts(
        rosters.waiver_recommendations(spark, usual_dir, through_week=9)
    )
    roster_index = group_by_key(
        run_reference_sql("current_rosters", usual_dir),
        "league_key",
        "week",
        "player_key",
    )
    for swaps in group_by_key(recommendations, "league_key", "team_key").values():
        assert sorted(row["place"] for row in swaps) == [1, 2, 3][: len(swaps)]
    for row in recommendations:
        assert row["week"] <= 9 and row["expected_gain"] > 0
        assert not roster_index[row["league_key"], row["week"], row["player_key"]]
        roster_rows = roster_index[row["league_key"], row["week"], row["replaces_key"]]
        assert row["team_key"] in [roster_row["team_key"] for roster_row in roster_rows]
    holdout = run_reference_sql("player_form", usual_dir).to_pandas().query("week > 9")
    mean_points = holdout.groupby(["league_key", "player_key"]).points.mean().to_dict()
    gains = [
        mean_points.get((row["league_key"], row["player_key"]), np.nan)
        - mean_points.get((row["league_key"], row["replaces_key"]), np.nan)
        for row in recommendations
    ]
    assert len(gains) > 100
    assert np.nanmean(gains) > 0.5


def test_recommendations_ignore_pickups_from_the_same_league(
    spark, usual_dir, tmp_path
):
    league = "390.l.1700017"
    tables = {
        name: [
            row
            for row in read_stored_rows(usual_dir, name)
            if row["league_key"] == league
        ]
        for name in ("rosters", "player_weeks")
    }
    assert tables["rosters"]
    assert rosters.waiver_recommendations(
        spark, append_tables(tmp_path, **tables)
    ).isEmpty()
