"""Pure-Python reference extraction, one response at a time, used to verify the Spark jobs."""

import re
from collections import defaultdict
from xml.etree import ElementTree

from tests.documents import LIST_PATHS
from tests.support import read_stored_rows

WEEKS = range(1, 17)
REQUEST_KEY = ("resource", "league_key", "week", "team_key", "player_keys")


def number(text):
    return (
        float(text)
        if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text or "")
        else None
    )


def whole(text):
    return int(text) if re.fullmatch(r" *[+-]?[0-9]{1,9} *", text or "") else None


def flag(text):
    return {"1": True, "0": False}.get(text)


_CASTS_BY_COLUMN = {
    **dict.fromkeys(["trades", "moves", "rank", "playoff_seed", "round"], whole),
    **dict.fromkeys(
        ["points", "points_for", "points_against", "percentage", "value"], number
    ),
    **dict.fromkeys(["team_1_act", "team_1_proj", "team_2_act", "team_2_proj"], number),
    **dict.fromkeys(["is_playoffs", "is_consolation", "is_tied"], flag),
}


def cast_rows(rows, without=("fetched_at",)):
    """Cast numeric and boolean columns from strings and drop the columns in `without`."""
    return [
        {
            name: _CASTS_BY_COLUMN[name](value) if name in _CASTS_BY_COLUMN else value
            for name, value in row.items()
            if name not in without
        }
        for row in rows
    ]


def text(element, path):
    return (element.findtext(path) or "").strip(" \t\r\n") or None


def validate_response(response):
    """Return a response's validation verdict and its XML root, which is None unless valid."""
    resource = response["resource"]
    status = response["status"]
    body = response["body"]
    fields_by_resource = {
        "scoreboard": ["week"],
        "players": ["week"],
        "roster": ["week", "team_key"],
    }
    required_fields = fields_by_resource.get(resource, []) + ["league_key"] * (
        resource != "game"
    )
    if resource not in LIST_PATHS or any(
        response[name] is None for name in required_fields
    ):
        return "bad_request", None
    if status != 200:
        failure = "server_error" if (status or 0) >= 500 else "failed"
        return ("rate_limited" if status == 999 else failure), None
    if not (body or "").strip():
        return "empty", None
    try:
        root = ElementTree.fromstring(body.strip())
    except ElementTree.ParseError:
        return "malformed", None
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    section = LIST_PATHS[resource].split("/")[0]
    if root.tag != "fantasy_content" or root.find(f"{section}/*") is None:
        return "error_document", None
    return "ok", root


class BruteForce:
    """Builds the expected tables from a directory's responses, leaving measures as strings."""

    def __init__(self, data_dir):
        rows_by_id = {
            row["response_id"]: row
            for row in read_stored_rows(data_dir, "api_responses")
        }
        self.responses = [rows_by_id[response_id] for response_id in sorted(rows_by_id)]
        for response in self.responses:
            response["verdict"], response["root"] = validate_response(response)
        self.ok = [
            response for response in self.responses if response["verdict"] == "ok"
        ]

    def latest(self, resource, *key_columns):
        """Return the latest valid response for each league and combination of `key_columns`."""
        responses = (
            response for response in self.ok if response["resource"] == resource
        )
        return {
            tuple(row[name] for name in ("league_key", *key_columns)): row
            for row in responses
        }

    @staticmethod
    def items(response):
        return response["root"].findall(LIST_PATHS[response["resource"]])

    def _listed(self, resource, key, parse_key=str, **column_paths):
        rows = {}
        for (league,), response in self.latest(resource).items():
            for item in self.items(response):
                key_value = text(item, key) and parse_key(text(item, key))
                if key_value is not None:
                    fields = {
                        column: text(item, path)
                        for column, path in column_paths.items()
                    }
                    metadata = {
                        "league_key": league,
                        "fetched_at": response["fetched_at"],
                    }
                    rows[league, key_value] = metadata | {key: key_value} | fields
        return list(rows.values())

    def teams(self):
        return self._listed("teams", "team_key", team_name="name")

    def standings(self):
        standings_fields = ("points_for", "points_against", "rank", "playoff_seed")
        return self._listed(
            "standings",
            "team_key",
            name="name",
            owner="managers/manager[1]/nickname",
            trades="number_of_trades",
            moves="number_of_moves",
            draft_grade="draft_grade",
            percentage="team_standings/outcome_totals/percentage",
            **{name: f"team_standings/{name}" for name in standings_fields},
        )

    def draft_results(self):
        columns = {name: name for name in ("round", "team_key", "player_key")}
        return self._listed("draftresults", "pick", whole, **columns)

    def stat_categories(self):
        return self._listed("settings", "stat_id", name="name")

    def matchups(self, response):
        rows = []
        for position, item in enumerate(self.items(response)):
            row = {
                name: response[name] for name in ("league_key", "week", "fetched_at")
            }
            row |= {
                name: text(item, name)
                for name in ("is_playoffs", "is_consolation", "is_tied")
            }
            row |= {
                "matchup_pos": position,
                "winner_key": text(item, "winner_team_key"),
            }
            for side in (1, 2):
                team_path = f"teams/team[{side}]"
                row[f"team_{side}_key"] = text(item, f"{team_path}/team_key")
                row[f"team_{side}_name"] = text(item, f"{team_path}/name")
                row[f"team_{side}_proj"] = text(
                    item, f"{team_path}/team_projected_points/total"
                )
                row[f"team_{side}_act"] = text(item, f"{team_path}/team_points/total")
            rows.append(row)
        return rows

    def fault(self, response):
        """Return the failure reason for a missing or invalid scoreboard response, else None."""
        if response is None:
            return "no_ok_response"
        rows = self.matchups(response)
        if not all(row["team_1_key"] and row["team_2_key"] for row in rows):
            return "missing_team_key"
        return None if rows else "no_matchups"

    def scores(self):
        scoreboards = self.latest("scoreboard", "week")
        return [
            row
            for (league, week), response in scoreboards.items()
            if week in WEEKS
            and not any(
                self.fault(scoreboards.get((league, w))) for w in range(1, week + 1)
            )
            for row in self.matchups(response)
        ]

    def rosters(self, teams=None):
        """Return roster rows for `teams`, or for every requested team by default."""
        team_keys = teams is not None and {
            (row["league_key"], row["team_key"]) for row in teams
        }
        rows = {}
        for (league, team, week), response in self.latest(
            "roster", "team_key", "week"
        ).items():
            if week not in WEEKS or (
                teams is not None and (league, team) not in team_keys
            ):
                continue
            for item in self.items(response):
                positions = [
                    text(pos, ".")
                    for pos in item.findall("eligible_positions/position")
                ]
                rows[league, team, week, text(item, "player_key")] = {
                    "league_key": league,
                    "week": week,
                    "manager_key": team,
                    "manager": text(response["root"], "team/name"),
                    "player_key": text(item, "player_key"),
                    "player_name": text(item, "name/full"),
                    "team_name": text(item, "editorial_team_full_name"),
                    "pos": text(item, "selected_position/position"),
                    "eligible_pos": list(filter(None, positions)) or None,
                    "bye_week": text(item, "bye_weeks/week") == f"{week}",
                }
        return [row for row in rows.values() if row["player_key"]]

    def player_weeks(self):
        rows = {}
        for response in self.ok:
            if response["resource"] != "players" or response["week"] not in WEEKS:
                continue
            for item in self.items(response):
                stats = item.findall("player_stats/stats/stat")
                rows[
                    response["league_key"], response["week"], text(item, "player_key")
                ] = {
                    **{
                        name: response[name]
                        for name in ("league_key", "week", "fetched_at")
                    },
                    "player_key": text(item, "player_key"),
                    "player_name": text(item, "name/full"),
                    "points": text(item, "player_points/total"),
                    "stats": [
                        (text(stat, "stat_id"), text(stat, "value")) for stat in stats
                    ],
                }
        return [row for row in rows.values() if row["player_key"]]

    def rostered_players(self):
        """Return the player keys in the extracted rosters, grouped by league."""
        players_by_league = defaultdict(set)
        for row in self.rosters(self.teams()):
            players_by_league[row["league_key"]].add(row["player_key"])
        return players_by_league

    def as_stored_tables(self, leagues=None):
        """Return a full extract of `leagues` (default all) in the stored tables' layout."""
        rostered = self.rostered_players()
        tables = {
            "standings": self.standings(),
            "scores": self.scores(),
            "rosters": self.rosters(self.teams()),
            "draft_results": self.draft_results(),
            "stat_categories": self.stat_categories(),
            "player_weeks": [
                row
                for row in self.player_weeks()
                if row["player_key"] in rostered[row["league_key"]]
            ],
        }
        return {
            name: [
                row for row in rows if leagues is None or row["league_key"] in leagues
            ]
            for name, rows in tables.items()
        }
