"""Input tables full of edge cases. All values, and the corrupted bodies, are made up for the tests.

Values come from small pools, so ties, namesakes, repeats and dangling keys are everywhere. The only
rules kept are that key columns are filled and that rows with the same key and pull are copies.
"""

import random
from datetime import timedelta
from itertools import product

from scorebook.sources.schemas import STORED_KEYS
from tests.documents import document, player
from tests.support import NOON, append_tables

LEAGUES = ["390.l.1", "390.l.2", "399.l.1", "417.l.a b/c=d%20+é*:", "keyless"]
TEAMS = ["t1", "t2", "t3", "t10", "T1"]
WEEKS = [0, 1, 2, 3, 5, 9, 10, 11, 12, 17]
NUMBERS = [
    "7",
    "7.00",
    " 7. ",
    "+.5",
    "-3.25",
    "0",
    "-0",
    "0.1",
    "0.2",
    "0.3",
    "12.01",
    "250",
]
INVALID_NUMBERS = [
    None,
    "",
    "-",
    "NaN",
    "n/a",
    "1e3",
    "Infinity",
    "7d",
    "1.2.3",
    ".",
    "7\n",
    "٧",
]
WHOLE_NUMBERS = [
    "1",
    "1",
    "2",
    " 9 ",
    "+10",
    "01",
    "-1",
    "1.0",
    "1234567890",
    "",
    "-",
    None,
]
FLAG_NAMES = ["is_playoffs", "is_consolation", "is_tied"]
FLAGS = ["0", "0", "0", "1", "1", "true", " 1", "", None]
OWNERS = ["ann", "Ann", "bob", "bob ", "cy", "dee", "(hidden)", "(Hidden)", "", None]
NAMES = [
    "Al",
    "Al",
    "al",
    ' Bo, "the" \\ ',
    "Cy\nCy",
    "Di\r\nDi",
    "Ed\rEd",
    "Zoé 🏈",
    "Zoe\u0301",
    "A & <B>",
    '""',
    "#null",
    "",
    None,
]
SLOTS = ["QB", "RB", "RB", "WR", "W/R", "BN", "BN", "IR", "bn", None]
ELIGIBLE_POSITIONS = [
    ["QB"],
    ["RB", "W/R"],
    ["WR", "W/R"],
    ["WR", "RB", "W/R"],
    [None, "RB"],
    [],
    None,
]
STAT_IDS = ["1", "2", "3", "4", "10", "01"]
STAT_NAMES = [
    "Sack",
    "sack",
    "Passing Yards",
    "Passing Yards",
    "Receptions",
    "A.b `c`",
    None,
]
INVALID_BODIES = [
    None,
    "",
    " \n\t",
    "Down for upkeep",
    "<html><body><br></body></html>",
    "<error><description>later</description></error>",
    "<fantasy_content/>",
]


class _EdgeCaseGenerator(random.Random):
    def number(self):
        return self.choice(NUMBERS if self.random() < 0.85 else INVALID_NUMBERS)

    def whole(self):
        return self.choice(WHOLE_NUMBERS)

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def or_null(self, values):
        return self.choice(values) if self.random() < 0.9 else None

    def stat_list(self):
        return self.some(lambda: (self.or_null(STAT_IDS), self.number()), 5)

    def stored_row(self, table, key) -> dict:
        team_keys = [self.choice(TEAMS), self.choice(TEAMS)]
        name_cols = [
            "name",
            "team_name",
            "manager",
            "player_name",
            "team_1_name",
            "team_2_name",
        ]
        numeric_cols = ["points", "points_for", "points_against", "percentage"]
        numeric_cols += [
            f"team_{side}_{kind}" for side in (1, 2) for kind in ("act", "proj")
        ]
        integer_cols = ["trades", "moves", "rank", "playoff_seed", "round"]
        row = {
            **{column: self.choice(NAMES) for column in name_cols},
            **{column: self.number() for column in numeric_cols},
            **{column: self.whole() for column in integer_cols},
            **{flag: self.choice(FLAGS) for flag in FLAG_NAMES},
            "owner": self.choice(OWNERS),
            "draft_grade": self.or_null(["A", "a", "B+"]),
            "team_key": self.or_null(TEAMS),
            "player_key": self.or_null(get_player_keys(key["league_key"])),
            "team_1_key": team_keys[0],
            "team_2_key": team_keys[1],
            "winner_key": self.choice([*team_keys, *team_keys, "t9", None]),
            "pos": self.choice(SLOTS),
            "eligible_pos": self.choice(ELIGIBLE_POSITIONS),
            "bye_week": self.random() < 0.2,
            "stats": self.or_null([self.stat_list()] * 9 + [[None]]),
        }
        if table == "stat_categories":
            row["name"] = self.choice(STAT_NAMES)
        return row | key

    def stored_table(self, table, fraction) -> list[dict]:
        rows = []
        for league, pull_id in product(LEAGUES, (1, 2, 3)):
            key_values = {
                "league_key": [league],
                "team_key": TEAMS + ["idle"],
                "manager_key": TEAMS,
                "player_key": get_player_keys(league),
                "week": WEEKS,
                "matchup_pos": [0, 1, 3],
                "pick": range(1, 15),
                "stat_id": STAT_IDS,
            }
            days = pull_id * 5 * (1 + LEAGUES.index(league) ** 2)
            for values in product(
                *(key_values[column] for column in STORED_KEYS[table])
            ):
                if self.random() < fraction:
                    row = self.stored_row(table, dict(zip(STORED_KEYS[table], values)))
                    rows.append(
                        row | {"pull_id": pull_id, "pulled_at": NOON + timedelta(days)}
                    )
        return self.with_repeats(rows)

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def item(self, resource, league) -> dict:
        def make_matchup_team():
            return {
                "team_key": self.choice(TEAMS) if self.random() < 0.98 else "",
                "name": self.choice(NAMES),
                "team_points": {"total": self.number()},
                "team_projected_points": self.or_null([{"total": self.number()}]),
            }

        if resource == "game":
            return {
                "game_id": self.or_null(["390", "399", "417", "2019"]),
                "season": self.or_null(["2019", " 2020 ", "soon"]),
                self.choice(["code", "is_over", "url"]): self.choice(
                    ["", "x", {"inner": "y"}]
                ),
            }
        if resource == "scoreboard":
            return {
                **{flag: self.choice(FLAGS) for flag in FLAG_NAMES},
                "winner_team_key": self.or_null(TEAMS),
                "teams": {
                    "team": [
                        make_matchup_team()
                        for _ in range(self.choice([2] * 20 + [1, 3]))
                    ]
                },
            }
        if resource in ("roster", "players"):
            return player(
                self.or_null(get_player_keys(league)),
                self.choice(NAMES),
                self.number(),
                self.stat_list(),
                editorial_team_full_name=self.choice(NAMES),
                selected_position={"position": self.choice(SLOTS)},
                eligible_positions={
                    "position": self.choice([*ELIGIBLE_POSITIONS, ["", "QB"], [" "]])
                },
                bye_weeks=self.or_null([{"week": self.whole()}]),
            )
        return {
            "team_key": self.or_null([*TEAMS, "never stored"]),
            "player_key": self.or_null(get_player_keys(league)),
            "stat_id": self.or_null(STAT_IDS),
            "name": self.choice(STAT_NAMES if resource == "settings" else NAMES),
            **{name: self.whole() for name in ("pick", "round")},
            **{name: self.whole() for name in ("number_of_trades", "number_of_moves")},
            "draft_grade": self.or_null(["A", ""]),
            "managers": {
                "manager": self.some(lambda: {"nickname": self.choice(OWNERS)}, 3)
            },
            "team_standings": {
                **{name: self.whole() for name in ("rank", "playoff_seed")},
                **{name: self.number() for name in ("points_for", "points_against")},
                "outcome_totals": {"percentage": self.number()},
            },
        }

    def attempt(self, resource, league, week, team) -> dict:
        items = [
            self.item(resource, league)
            for _ in range(self.choice([0, 1, 2, 3, 6, 6, 8, 8]))
        ]
        body = document(
            resource, items[:1] if resource == "game" else items, self.choice(NAMES)
        )
        if self.random() < 0.15:
            body = self.choice(
                [*INVALID_BODIES, body[:-9], body + "x", body * 2, f"\n {body}\n"]
            )
        delay = timedelta(
            days=self.choice([10, 30, 300]), minutes=15 * self.randrange(60)
        )
        attempt = {
            "fetched_at": NOON + delay,
            "resource": resource,
            "league_key": None if resource == "game" else league,
            "week": week,
            "team_key": team,
            "player_keys": self.or_null(["a", "b"]) if resource == "players" else None,
            "status": self.choice([200] * 25 + [999, 999, 500, 1000, 404, None]),
            "body": body,
        }
        corruptions = [
            {"league_key": None},
            {"week": None},
            {"week": 4},
            {"resource": "Teams"},
        ]
        return attempt | (self.choice(corruptions) if self.random() < 0.08 else {})

    def responses(self) -> list[dict]:
        season_resources = [
            *["game"] * 4,
            "teams",
            "standings",
            "draftresults",
            "settings",
        ]
        requests = [
            *product(season_resources, LEAGUES, [None], [None]),
            *product(["scoreboard", "players"], LEAGUES, WEEKS, [None]),
            *product(["roster"], LEAGUES, [0, 1, 2, 3, 17], TEAMS),
        ]
        with_retries = [
            request for request in requests for _ in range(self.randint(1, 3))
        ]
        attempts = [self.attempt(*request) for request in with_retries]
        self.shuffle(attempts)
        return self.with_repeats(
            [row | {"response_id": i} for i, row in enumerate(attempts)]
        )

    def registry(self) -> list[dict]:
        return [
            {
                "entry_id": entry_id,
                "account_id": self.randrange(25),
                "year": self.or_null([2019, 2020, 2021]),
                "gameid": self.or_null(["390", "390", "399", "417", " 390"]),
                "leagueid": self.or_null(
                    ["1", "2", LEAGUES[3][6:], str(self.randrange(30))]
                ),
            }
            for entry_id in self.sample(range(1000), 60)
        ]


def get_player_keys(league) -> list[str]:
    """Return the player keys for a league's season."""
    return [f"{league.split('.')[0]}.p.{player_id}" for player_id in range(1, 12)] + [
        "loose"
    ]


def write_edge_case_tables(data_dir, seed=7) -> str:
    """Write all input tables to `data_dir`."""
    generator = _EdgeCaseGenerator(seed)
    fractions = {"rosters": 0.09, "scores": 0.35}
    stored = {
        table: generator.stored_table(table, fractions.get(table, 0.5))
        for table in STORED_KEYS
    }
    return append_tables(
        data_dir,
        league_registry=generator.registry(),
        api_responses=generator.responses(),
        **stored,
    )
