"""Unit tests for column expressions."""

import math

import pytest
from pyspark.sql import functions as F

from scorebook.functions import keys, numbers
from scorebook.functions.lookups import build_league_lookups, look_up
from scorebook.functions.stat_lists import stat_column_names
from tests.support import as_tuples


@pytest.mark.parametrize(
    "expression, cases",
    [
        (numbers.number, {".750": 0.75, " -3 ": -3, "+7.": 7, "1" + "0" * 30: 1e30}),
        (
            numbers.number,
            dict.fromkeys([None, "", "-", ".", "NaN", "1e3", "7d", "1 2", "7\n"]),
        ),
        (numbers.whole_number, {"007": 7, " -999999999": -999999999, "+5": 5}),
        (numbers.whole_number, dict.fromkeys([None, "", "1.0", "1.", "1000000000"])),
        (numbers.flag, {"1": True, "0": False, " 1": None, "true": None, None: None}),
        (
            keys.game_id,
            {"390.l.1": "390", "1.l.2.l.3": "1", "whole": "whole", ".l.1": ""},
        ),
        (keys.league_id, {"390.l.1": "1", "1.l.2.l.3": "3", "whole": "whole"}),
        (keys.player_game_id, {"390.p.1": "390", "390xpx1": "390xpx1"}),
        (keys.player_id, {"390.p.1": "1", "1.p.2.p.3": "3"}),
        (keys.league_year, {"348": "2015", "399": "2020", "3990": "3990", None: None}),
        (keys.owner_identity, {"ÅNN ": "ånn ", "(Hidden)": None, None: None}),
    ],
)
def test_expression(spark, expression, cases):
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(df.select("text", expression("text")).collect()) == cases


def test_sums_and_differences_avoid_floating_point_error(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "value double")
    array_sum = numbers.exact_list_sum(F.collect_list("value"))
    assert df.agg(numbers.total("value"), array_sum).first() == (0.3, 0.3)
    differences_df = df.select(numbers.exact_minus(F.lit(0.3), "value"))
    assert differences_df.collect() == [(0.2,), (0.1,), (None,)]


@pytest.mark.parametrize(
    "terms", [(1.0, 1e30), (1e-12, 3e-13), (9e17, 9e17), (1e300, 0.1, -1e300)]
)
def test_sums_handle_extreme_magnitudes(spark, terms):
    df = spark.createDataFrame([(term,) for term in terms], "value double")
    array_sum = numbers.exact_list_sum(F.collect_list("value"))
    assert df.agg(numbers.total("value"), array_sum).first() == (math.fsum(terms),) * 2


def test_lookups_accept_arbitrary_string_keys(spark):
    known_keys = ["1", "1,2", "", "é"]
    entries_df = spark.createDataFrame(
        [("x", key) for key in known_keys], "league_key string, key string"
    )
    lookup_df = build_league_lookups(entries_df, "key", "key", "lookup").withColumn(
        "key", F.explode(F.lit([*known_keys, "2", None]))
    )
    result_df = lookup_df.withColumn("value", look_up("lookup", "key"))
    expected = {key: key for key in known_keys} | {"2": None, None: None}
    assert dict(as_tuples(result_df, "key", "value")) == expected


def test_stat_column_names_are_sanitized_and_unique():
    names = ["Field Goals 50+ Yards", "Sack", "sack", "Sack 2", "🏈"]
    assert stat_column_names(names) == [
        "stat_field_goals_50_plus_yards",
        "stat_sack",
        "stat_sack_2",
        "stat_sack_2_2",
        "stat_unnamed",
    ]
