"""Check the jobs that read saved API responses against a brute-force reference implementation."""

import hashlib
import json
from collections import Counter, defaultdict
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.types import ArrayType, MapType, StructType

from scorebook.defaults import SEASON_YEARS
from scorebook.operators.players import spread_stats
from scorebook.plans import extraction, registry, season, selective, steps, upkeep
from scorebook.sources.schemas import RESOURCES
from scorebook.sources.store import LeagueStore
from tests.brute_force import (
    REQUEST_KEY,
    WEEKS,
    BruteForce,
    number,
    text,
    cast_rows,
    whole,
)
from tests.documents import player, make_response
from tests.support import (
    append_tables,
    as_dicts,
    as_tuples,
    assert_same_rows,
    run_reference_sql,
    read_stored_rows,
    written,
)


def pick(row, *columns):
    return {name: row[name] for name in columns}


def values(row, *columns):
    return tuple(row[name] for name in columns)


def test_response_validation_recovery_and_quarantine(spark, data_dir, plain, tmp_path):
    latest_ok_ids = {values(row, *REQUEST_KEY): row["response_id"] for row in plain.ok}

    def is_recovered(row):
        if row["verdict"] != "ok":
            return latest_ok_ids.get(values(row, *REQUEST_KEY), -1) > row["response_id"]

    expected = [
        pick(row, "response_id", "resource", "league_key", "verdict")
        | {"recovered": is_recovered(row)}
        for row in plain.responses
    ]
    assert_same_rows(
        extraction.validate_responses(spark, data_dir, str(tmp_path)), expected
    )
    columns = ("response_id", "body", "verdict")
    invalid_rows = [row for row in plain.responses if row["verdict"] != "ok"]
    quarantine_df = written(spark, tmp_path / "quarantine").read()
    assert as_tuples(quarantine_df, *columns) == as_tuples(invalid_rows, *columns)


@pytest.mark.parametrize(
    "job, table",
    [
        (extraction.extract_teams, "teams"),
        (extraction.extract_standings, "standings"),
        (extraction.extract_scores, "scores"),
        (extraction.extract_draft, "draft_results"),
        (extraction.extract_stat_categories, "stat_categories"),
    ],
)
def test_league_table(spark, data_dir, plain, job, table):
    expected = cast_rows(getattr(plain, table)())
    assert expected
    assert_same_rows(job(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job", [extraction.extract_rosters, steps.bye_flags, steps.eligible_positions]
)
def test_rosters_of_listed_teams(spark, data_dir, plain, job):
    actual = job(spark, data_dir)
    assert_same_rows(
        actual, [pick(row, *actual.columns) for row in plain.rosters(plain.teams())]
    )


def test_rosters_of_first_ranked_teams(spark, data_dir, plain):
    expected = plain.rosters(
        [row for row in plain.standings() if whole(row["rank"]) == 1]
    )
    assert expected
    assert_same_rows(extraction.selected_team_rosters(spark, data_dir), expected)


def test_player_points_and_stat_values(spark, data_dir, plain):
    player_weeks = plain.player_weeks()
    expected_points = cast_rows(player_weeks, without=["fetched_at", "stats"])
    assert_same_rows(extraction.extract_player_points(spark, data_dir), expected_points)
    expected_stats = [
        pick(row, "league_key", "week", "player_key")
        | {"stat_pos": position, "stat_id": stat_id, "value": value}
        for row in player_weeks
        for position, (stat_id, value) in enumerate(row["stats"])
    ]
    assert_same_rows(
        extraction.extract_stat_values(spark, data_dir), cast_rows(expected_stats)
    )


def test_retained_score_weeks_and_score_gaps(spark, data_dir, plain):
    matchup_counts = Counter(
        values(row, "league_key", "week") for row in plain.scores()
    )
    actual = as_tuples(
        steps.kept_score_weeks(spark, data_dir), "league_key", "week", "matchups"
    )
    assert actual == sorted((*key, count) for key, count in matchup_counts.items())

    scoreboards = plain.latest("scoreboard", "week")
    requested = {
        (r["league_key"], r["week"])
        for r in plain.responses
        if r["resource"] == "scoreboard"
    }
    expected = []
    for league in {league for league, _ in requested} - {None}:
        errors = {week: plain.fault(scoreboards.get((league, week))) for week in WEEKS}
        if gap_week := next((week for week in WEEKS if errors[week]), None):
            dropped = [
                scoreboards[league, week]
                for week in WEEKS
                if week > gap_week and not errors[week]
            ]
            expected.append(
                {
                    "league_key": league,
                    "first_bad_week": gap_week,
                    "reason": (
                        errors[gap_week]
                        if (league, gap_week) in requested
                        else "not_requested"
                    ),
                    "lost_weeks": len(dropped),
                    "lost_matchups": sum(
                        len(plain.items(scoreboard)) for scoreboard in dropped
                    ),
                }
            )
    assert_same_rows(extraction.lost_score_weeks(spark, data_dir), expected)


def get_descriptor_fields(reference):
    """Return the field names of each game descriptor, grouped by season and game ID."""
    fields_by_game = defaultdict(list)
    for response in reference.ok:
        if response["resource"] == "game":
            game = response["root"].find("game")
            fields_by_game[whole(text(game, "season")), text(game, "game_id")].append(
                {f.tag for f in game}
            )
    return {key: fields for key, fields in fields_by_game.items() if None not in key}


def test_game_ids(spark, data_dir, plain):
    expected = [
        {
            "season": year,
            "game_id": game_id,
            "responses": len(fields),
            "fields": sorted(set().union(*fields)),
            "recoded": SEASON_YEARS.get(game_id) == str(year),
        }
        for (year, game_id), fields in get_descriptor_fields(plain).items()
    ]
    assert expected
    assert_same_rows(registry.find_game_ids(spark, data_dir), expected)
    response_count = sum(row["responses"] for row in expected)
    assert steps.season_descriptors(spark, data_dir).count() == response_count


def test_registry_audit(spark, data_dir, plain):
    resolved_ids = set(
        run_reference_sql("resolve_league_keys", data_dir)["entry_id"].to_pylist()
    )
    games = get_descriptor_fields(plain)
    pulled_leagues = {
        row["league_key"] for row in plain.ok + read_stored_rows(data_dir, "teams")
    }
    expected = []
    for entry in read_stored_rows(data_dir, "league_registry"):
        year, game_id, league_id = values(entry, "year", "gameid", "leagueid")
        key = None if None in (game_id, league_id) else f"{game_id}.l.{league_id}"
        violations = {
            "incomplete": None in (year, key),
            "shadowed": entry["entry_id"] not in resolved_ids,
            "wrong_game": any(year == game_year for game_year, _ in games)
            and (year, game_id) not in games,
            "never_pulled": key not in pulled_leagues,
        }
        verdict = next((name for name, applies in violations.items() if applies), "ok")
        expected.append(
            pick(entry, "entry_id", "account_id", "year")
            | {"league_key": key, "verdict": verdict}
        )
    assert_same_rows(registry.registry_audit(spark, data_dir), expected)


def test_resume_requests(spark, data_dir, plain):
    teams = plain.teams()
    players = plain.rostered_players()
    season_resources = ["teams", "standings", "draftresults", "settings"]
    required = set()
    for league in run_reference_sql("resolve_league_keys", data_dir)[
        "league_key"
    ].to_pylist():
        weekly = [("scoreboard", None), *(("players", key) for key in players[league])]
        weekly += [
            ("roster", row["team_key"]) for row in teams if row["league_key"] == league
        ]
        required |= {(league, resource, None, None) for resource in season_resources}
        required |= {
            (league, resource, week, item)
            for resource, item in weekly
            for week in WEEKS
        }
    completed = {
        (league, name, None, None)
        for name in season_resources
        for (league,) in plain.latest(name)
    }
    scoreboards = plain.latest("scoreboard", "week")
    rosters = plain.latest("roster", "week", "team_key")
    completed |= {(league, "scoreboard", week, None) for league, week in scoreboards}
    completed |= {(league, "roster", week, team) for league, week, team in rosters}
    completed |= {
        (r["league_key"], "players", r["week"], r["player_key"])
        for r in plain.player_weeks()
    }
    columns = ("league_key", "resource", "week", "item_key")
    expected = [dict(zip(columns, request)) for request in required - completed]
    assert_same_rows(registry.resume_requests(spark, data_dir), expected)


def leaves(element, path=()):
    for child in element:
        if len(child):
            yield from leaves(child, (*path, child.tag))
        else:
            yield "/".join((*path, child.tag)), text(child, ".")


def test_response_field_profiling(spark, data_dir, plain):
    occurrences_by_field = defaultdict(list)
    for response in plain.ok:
        for path, content in leaves(response["root"]):
            occurrences_by_field[response["resource"], path].append(
                (response["response_id"], content)
            )
    expected = []
    for (resource, path), occurrences in occurrences_by_field.items():
        counts_by_response = Counter(response_id for response_id, _ in occurrences)
        expected.append(
            {
                "resource": resource,
                "path": path,
                "responses": len(counts_by_response),
                "occurrences": len(occurrences),
                "empty_occurrences": sum(content is None for _, content in occurrences),
                "max_per_response": max(counts_by_response.values()),
            }
        )
    assert_same_rows(extraction.response_field_census(spark, data_dir), expected)


def extract_declared_content(elements, data_type):
    """Parse XML elements that share a tag as `data_type`, omitting null and empty fields."""
    if isinstance(data_type, ArrayType):
        return [
            extract_declared_content([element], data_type.elementType)
            for element in elements
        ] or None
    if not elements:
        return None
    if isinstance(data_type, MapType):
        return sorted({child.tag for child in elements[-1]})
    if not isinstance(data_type, StructType):
        return text(elements[-1], ".")
    fields = {
        f.name: extract_declared_content(elements[-1].findall(f.name), f.dataType)
        for f in data_type
    }
    return without_gaps(fields)


def without_gaps(value):
    if isinstance(value, dict):
        value = {
            name: cleaned
            for name, child in value.items()
            if (cleaned := without_gaps(child))
        }
    return (
        list(map(without_gaps, value)) if isinstance(value, list) else value
    ) or None


def test_decoded_documents(spark, data_dir, plain):
    actual = as_tuples(
        steps.decoded_documents(spark, data_dir), "response_id", "content"
    )
    assert [response_id for response_id, _ in actual] == [
        row["response_id"] for row in plain.ok
    ]
    assert {row["resource"] for row in plain.ok} == set(RESOURCES)
    schemas = {
        name: StructType.fromDDL(resource.content)
        for name, resource in RESOURCES.items()
    }
    for (_, content), response in zip(actual, plain.ok):
        name, decoded = response["resource"], json.loads(content or "null")
        elements = response["root"].findall(RESOURCES[name].path.replace(".", "/"))
        decoded = (
            sorted(decoded.keys() - {"_text"})
            if name == "game"
            else without_gaps(decoded)
        )
        assert decoded == extract_declared_content(elements, schemas[name])


def test_flattened_fields(spark, data_dir, plain):
    request_cols = ("response_id", "resource", "league_key", "week", "team_key")
    expected = Counter()
    for response in plain.ok:
        for record_pos, record in enumerate(plain.items(response)):
            counts = Counter()
            for field, value in leaves(record) if len(record) else ():
                expected[
                    (
                        *values(response, *request_cols),
                        record_pos,
                        field,
                        counts[field],
                        value,
                    )
                ] += 1
                counts[field] += 1
    actual = extraction.flatten_response_fields(spark, data_dir).toArrow()
    assert actual.column_names == [
        *request_cols,
        "record_pos",
        "field",
        "field_pos",
        "value",
    ]
    assert Counter(zip(*actual.to_pydict().values())) == expected


def test_archive_pruning_preserves_extracted_tables(spark, data_dir, plain, tmp_path):
    latest_ids = {}
    for row in plain.ok:
        dedup_keys = {
            "game": [row["response_id"]],
            "scoreboard": [row["week"]],
            "roster": [values(row, "week", "team_key")],
            "players": [
                (row["week"], k)
                for i in plain.items(row)
                if (k := text(i, "player_key"))
            ],
        }
        for dedup_key in dedup_keys.get(row["resource"], [None]):
            latest_ids[row["league_key"], row["resource"], dedup_key] = row[
                "response_id"
            ]
    retained_ids = set(latest_ids.values())
    expected = [
        pick(row, "response_id", "resource", "league_key")
        | {"action": "superseded" if row["verdict"] == "ok" else "unusable"}
        | ({"action": "kept"} if row["response_id"] in retained_ids else {})
        | {"body_bytes": len((row["body"] or "").encode())}
        for row in plain.responses
    ]
    assert_same_rows(
        extraction.prune_response_archive(spark, data_dir, str(tmp_path)), expected
    )

    archive = as_dicts(LeagueStore(spark, str(tmp_path)).table("api_responses"))
    assert_same_rows(
        archive,
        [pick(r, *archive[0]) for r in plain.ok if r["response_id"] in retained_ids],
    )
    pruned = BruteForce(append_tables(tmp_path / "plain", api_responses=archive))
    for name, rows in plain.as_stored_tables().items():
        assert_same_rows(pruned.as_stored_tables()[name], rows)
    rerun_df = extraction.prune_response_archive(spark, str(tmp_path))
    assert as_tuples(rerun_df, "action") == [("kept",)] * len(retained_ids)


def expected_player_rows(reference, data_dir, predicate):
    """Build the expected player table for the `(league, player)` pairs matching `predicate`."""
    rows = [
        row
        for row in reference.player_weeks()
        if predicate(row["league_key"], row["player_key"])
    ]
    input_dir = append_tables(
        data_dir, player_weeks=rows, stat_categories=reference.stat_categories()
    )
    return run_reference_sql("player_week_stats", input_dir)


def test_selective_pull(spark, data_dir, plain, tmp_path):
    output_dir = tmp_path / "out"
    leagues = set(
        run_reference_sql("resolve_league_keys", data_dir)["league_key"].to_pylist()
    )
    top_teams = [
        r
        for r in plain.standings()
        if whole(r["rank"]) == 1 and r["league_key"] in leagues
    ]
    rosters = [
        row for row in plain.rosters(plain.teams()) if row["league_key"] in leagues
    ]
    team_keys = set(as_tuples(top_teams, "league_key", "team_key"))
    top_rosters = [
        row for row in rosters if values(row, "league_key", "manager_key") in team_keys
    ]
    player_keys = set(as_tuples(top_rosters, "league_key", "player_key"))
    expected = expected_player_rows(
        plain, tmp_path / "expected", lambda *key: key in player_keys
    )
    assert_same_rows(
        spread_stats(selective.selective_pull(spark, data_dir, str(output_dir))),
        expected,
    )
    assert_same_rows(written(spark, output_dir / "rosters").read(), rosters)


def test_stages_filter_by_years_teams_and_players(spark, tmp_path):
    responses = [
        make_response(
            10 * year + i,
            resource,
            items,
            league_key=f"{year}.l.1",
            week=1,
            team_key=team,
        )
        for year in (1, 2)
        for i, (resource, team, items) in enumerate(
            [
                ("teams", None, [{"team_key": "a"}, {"team_key": "b"}]),
                ("roster", "a", [player("of a")]),
                ("roster", "b", [player("of b")]),
                ("players", None, [player("of a"), player("of b"), player("free")]),
            ]
        )
    ]
    entries = [
        {
            "entry_id": year,
            "account_id": 1,
            "year": year,
            "gameid": str(year),
            "leagueid": "1",
        }
        for year in (1, 2)
    ]
    data_dir = append_tables(
        tmp_path / "in", api_responses=responses, league_registry=entries
    )
    key_cols = ("league_key", "player_key")

    assert (
        as_tuples(season.league_tables(spark, data_dir, years=[2]), key_cols[0])
        == [("2.l.1",)] * 5
    )
    extract = partial(
        season.player_stats_extract, spark, data_dir, str(tmp_path / "1"), years=[1]
    )
    assert as_tuples(extract(teams=["b"]), *key_cols) == [("1.l.1", "of b")]
    assert as_tuples(extract(players=["free"]), *key_cols) == [("1.l.1", "free")]
    for team in "ab":
        teams_df = spark.createDataFrame(
            [("1.l.1", team)], "league_key string, team_key string"
        )
        assert as_tuples(extract(teams=teams_df), *key_cols) == [
            ("1.l.1", f"of {team}")
        ]

    run_stage = partial(
        selective.pull_stage, spark, data_dir, str(tmp_path / "by-year")
    )
    run_stage(stage=1)
    run_stage(stage=2, teams="a")
    run_stage(stage=2, years=[2], players="free")
    players_df = written(spark, tmp_path / "by-year" / "players").read()
    assert as_tuples(players_df, *key_cols) == [("1.l.1", "of a"), ("2.l.1", "free")]


def test_response_files_round_trip(spark, data_dir, plain, tmp_path):
    expected = [
        pick(row, "response_id", "resource", "league_key", "week", "verdict")
        | {
            "body_bytes": len(row["body"].encode()),
            "body_sha256": hashlib.sha256(row["body"].encode()).hexdigest(),
        }
        for row in plain.responses
        if row["status"] == 200 and row["body"] and row["verdict"] != "bad_request"
    ]
    output_dir = tmp_path / "with space"
    assert_same_rows(
        extraction.response_file_scan(spark, data_dir, str(output_dir)), expected
    )
    assert len(list(output_dir.glob("files-*/**/*.xml"))) == len(expected)
    assert list(output_dir.glob("files-*/roster/league_key=390.l.*/week=1/*.xml"))
    assert list(output_dir.glob("api_responses.parquet/*/resource=roster/*.parquet"))


def test_league_tables(spark, data_dir, plain, tmp_path):
    tables = {
        "teams": plain.teams(),
        "standings": plain.standings(),
        "scores": plain.scores(),
        "rosters": plain.rosters(plain.teams()),
        "draft_results": plain.draft_results(),
    }
    summary_df = season.league_tables(spark, data_dir, str(tmp_path))
    expected = []
    for name, rows in tables.items():
        assert_same_rows(written(spark, tmp_path / name).read(), cast_rows(rows))
        for league in {row["league_key"] for row in plain.responses} - {None}:
            league_rows = [row for row in rows if row["league_key"] == league]
            last_week = max(
                (row["week"] for row in league_rows if "week" in row), default=None
            )
            expected.append(
                {"league_key": league, "table_name": name}
                | {"row_count": len(league_rows), "last_week": last_week}
            )
    assert_same_rows(summary_df, expected)


def test_player_stats_extract(spark, data_dir, plain, tmp_path):
    expected = run_reference_sql(
        "player_week_stats", append_tables(tmp_path, **plain.as_stored_tables())
    )
    assert_same_rows(season.player_stats_extract(spark, data_dir), expected)


def reference_upsert(data_dir, table, key_cols, incoming):
    """Return the expected contents of the stored table after upserting `incoming` row by row."""
    stored = sorted(read_stored_rows(data_dir, table), key=lambda row: row["pull_id"])
    rows = {
        values(r, *key_cols): r | {"as_of": r["pulled_at"], "action": "kept"}
        for r in stored
    }
    for row in incoming:
        existing = rows.get(values(row, *key_cols))
        if existing is None or row["fetched_at"] > existing["as_of"]:
            action = "inserted" if existing is None else "updated"
            rows[values(row, *key_cols)] = row | {
                "as_of": row["fetched_at"],
                "action": action,
            }
    return cast_rows(rows.values(), without=["pull_id", "pulled_at", "fetched_at"])


def test_refresh_standings_is_idempotent(spark, data_dir, plain, tmp_path):
    expected = reference_upsert(
        data_dir, "standings", ["league_key", "team_key"], plain.standings()
    )
    assert {row["action"] for row in expected} == {"kept", "inserted", "updated"}
    for _ in range(2):
        assert_same_rows(
            upkeep.refresh_standings(spark, data_dir, str(tmp_path)), expected
        )


def test_refresh_player_weeks_is_idempotent(spark, data_dir, plain, tmp_path):
    key_cols = ["league_key", "week", "player_key"]
    expected = reference_upsert(
        data_dir, "player_weeks", key_cols, plain.player_weeks()
    )
    for row in expected:
        stats = row.pop("stats") or []
        raw_values = [
            stat["value"] if isinstance(stat, dict) else stat and stat[1]
            for stat in stats
        ]
        row["stat_count"] = len(stats)
        row["stat_total"] = float(
            sum(Decimal(value) for value in raw_values if number(value))
        )
    for _ in range(2):
        assert_same_rows(
            upkeep.refresh_player_weeks(spark, data_dir, str(tmp_path)), expected
        )


def test_union_of_stored_and_fetched_stats(spark, data_dir, plain):
    rows = as_dicts(steps.stored_and_fetched_stats(spark, data_dir))
    columns = ("league_key", "week", "player_key", "points", "stat_passing_yards")
    stored = [row for row in rows if row["source"] == "stored"]
    expected = run_reference_sql("player_week_stats", data_dir)
    assert as_tuples(stored, *columns) == as_tuples(expected, *columns)
    fetched = [
        row for row in rows if row["source"] == "fetched" and row["week"] in WEEKS
    ]
    assert len(fetched) == len(plain.player_weeks())


@pytest.mark.parametrize("max_week, weeks", [(None, [1, 17]), (16, [1])])
def test_union_uses_per_source_stat_names_and_shared_week_filter(
    spark, tmp_path, max_week, weeks
):
    stored = {"league_key": "390.l.1", "player_key": "p", "stats": [("1", "4")]}
    batch = [player("p", stats=[("1", "9")])]
    data_dir = append_tables(
        tmp_path,
        stat_categories=[{"league_key": "390.l.1", "stat_id": "1", "name": "Old"}],
        player_weeks=[stored | {"week": week} for week in (1, 17)],
        api_responses=[
            make_response(0, "settings", [{"stat_id": "1", "name": "New"}]),
            *(make_response(week, "players", batch, week=week) for week in (1, 17)),
        ],
    )
    stats_df = steps.stored_and_fetched_stats(spark, data_dir, max_week)
    assert as_tuples(stats_df, "source", "week", "stat_old", "stat_new") == [
        *(("fetched", week, None, 9) for week in weeks),
        *(("stored", week, 4, None) for week in weeks),
    ]
