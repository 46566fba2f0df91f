"""Judging and decoding single responses. All bodies, broken ones too, are made up for the tests."""

import random

import pytest

from scorebook.operators import extract
from scorebook.operators.census import profile_fields, flatten_record_fields
from scorebook.operators.responses import decode_responses, judge_responses
from scorebook.sources.schemas import RESOURCES
from scorebook.sources.store import LeagueStore
from tests.brute_force import validate_response
from tests.documents import document, matchup, player, make_response
from tests.support import append_tables, as_dicts, as_tuples

LEAGUE_XML = "<league><teams><team><team_key>t1</team_key></team></teams></league>"
VALID_BODY = f"<fantasy_content>{LEAGUE_XML}</fantasy_content>"

BODIES_BY_VERDICT = {
    "ok": [
        VALID_BODY,
        f" \r\n<?xml version='1.0'?>{VALID_BODY}\n\n",
        f"\ufeff<?xml version='1.0'?>{VALID_BODY}",
        f"<!-- <a> --><!DOCTYPE fantasy_content>{VALID_BODY}<!-- </fantasy_content> --><?done?>",
        f'<fantasy_content note="a > b">{LEAGUE_XML}</fantasy_content >',
        f"<fantasy_content><banner/>{LEAGUE_XML}</fantasy_content>",
        "<fantasy_content><league id='1'>text<unread/></league></fantasy_content>",
        "<fantasy_content><league><fantasy_content>x</fantasy_content></league></fantasy_content>",
        "<y:fantasy_content xmlns:y='u'><y:league><y:teams/></y:league></y:fantasy_content>",
    ],
    "empty": [None, "", " \t\r\n"],
    "malformed": [
        "Down for upkeep",
        "<?xml version='1.0'?>",
        "<!-- only a comment -->",
        "<p>one</p><p>two</p>",
        "<!DOCTYPE html><html><body><br></body></html>",
        VALID_BODY[:-1],
        VALID_BODY + "junk",
        VALID_BODY + "<extra/>",
        VALID_BODY + "</fantasy_content>",
        VALID_BODY + "<!-- unfinished",
        VALID_BODY + VALID_BODY,
        "junk" + VALID_BODY,
        VALID_BODY.replace("t1", "a & b"),
        VALID_BODY.replace("t1", "&nbsp;"),
        VALID_BODY.replace("t1", "\x01"),
        VALID_BODY.replace("t1", "\ufffe"),
        VALID_BODY.replace("t1", "&#xFFFF;"),
        VALID_BODY.replace("<team>", "<Team>"),
        f"<?xml version='1.0' encoding='?'?>{VALID_BODY}",
        f"<?xml version='1.0'encoding='UTF-8'?>{VALID_BODY}",
        VALID_BODY.replace("<team>", "<team a='1' a='2'>"),
        f"<fantasy_content/>{LEAGUE_XML}</fantasy_content>",
    ],
    "error_document": [
        "<error><description>later</description></error>",
        "<!DOCTYPE html><html><body>Busy</body></html>",
        f"<other>{LEAGUE_XML}</other>",
        f"<other>{VALID_BODY}</other>",
        f"<fantasy_contents>{LEAGUE_XML}</fantasy_contents>",
        VALID_BODY.replace("fantasy", "Fantasy"),
        VALID_BODY.replace("league", "League"),
        "<fantasy_content/>",
        "<fantasy_content>text</fantasy_content>",
        "<fantasy_content><league/></fantasy_content>",
        "<fantasy_content><league id='1'> text </league></fantasy_content>",
        "<fantasy_content><league><!-- <a/> --><![CDATA[<b/>]]></league></fantasy_content>",
        "<fantasy_content><team><name>x</name></team></fantasy_content>",
        f"<fantasy_content><outer>{LEAGUE_XML}</outer></fantasy_content>",
    ],
}


@pytest.fixture
def saved(spark, tmp_path):
    def save_responses(*responses):
        return LeagueStore(
            spark, append_tables(tmp_path, api_responses=responses)
        ).responses

    return save_responses


@pytest.mark.parametrize("decode", [[], ["teams"]])
def test_body_verdicts(saved, decode):
    cases = [
        (body, verdict)
        for verdict, bodies in BODIES_BY_VERDICT.items()
        for body in bodies
    ]
    responses = [
        make_response(i, "teams", body=body) for i, (body, _) in enumerate(cases)
    ]
    verdicts = as_tuples(
        judge_responses(saved(*responses), decode), "response_id", "verdict"
    )
    assert [
        (cases[i], verdict) for i, verdict in verdicts if verdict != cases[i][1]
    ] == []


@pytest.mark.parametrize("decode", [[], ["players"]])
def test_fuzzed_body_verdicts_match_strict_parser(saved, decode):
    body = document(
        "players", [player("p1", "A & B", "1.5", [("1", "2")], note={"deep": "x"})]
    )
    start = body.index("<league>")
    rng = random.Random(3)
    fragments = [
        "",
        "<",
        ">",
        "/",
        "&",
        " ",
        "<a>",
        "</a>",
        "<a/>",
        "text",
        "<!--",
        "]]>",
        "&#0;",
    ]
    bodies = [body[:length] for length in range(len(body))]
    for _ in range(1500):
        pos = rng.randrange(start, len(body) + 1)
        bodies.append(
            body[:pos] + rng.choice(fragments) + body[pos + rng.choice([0, 0, 1, 9]) :]
        )
    responses = [
        make_response(i, "players", week=1, body=text) for i, text in enumerate(bodies)
    ]
    verdicts = as_tuples(
        judge_responses(saved(*responses), decode), "response_id", "verdict"
    )
    assert [
        (bodies[i], actual)
        for i, actual in verdicts
        if actual != validate_response(responses[i])[0]
    ] == []


def test_field_profiling_reads_every_well_formed_body(saved):
    bodies = [
        body for verdict_bodies in BODIES_BY_VERDICT.values() for body in verdict_bodies
    ]
    responses = [make_response(i, "teams", body=body) for i, body in enumerate(bodies)]
    profile = as_tuples(
        profile_fields(saved(*responses)), "path", "responses", "empty_occurrences"
    )
    assert profile == [
        ("banner", 1, 1),
        ("league/fantasy_content", 1, 0),
        ("league/teams", 1, 1),
        ("league/teams/team/team_key", 6, 0),
        ("league/unread", 1, 1),
    ]


def test_request_and_status_checks_take_precedence_over_body(saved):
    cases = {
        "bad_request": make_response(1, "roster", week=1, status=999),
        "rate_limited": make_response(2, "teams", status=999),
        "server_error": make_response(3, "teams", status=1000),
        "failed": make_response(4, "teams", status=None, body=None),
        "ok": make_response(5, "game", [{"game_id": "1"}], league_key=None),
    }
    verdicts = as_tuples(
        judge_responses(saved(*cases.values())), "response_id", "verdict"
    )
    assert [verdict for _, verdict in verdicts] == list(cases)


def test_text_is_decoded_and_trimmed(saved):
    names = [
        "A &amp; B",
        "\n a  b ",
        "<![CDATA[x<y]]>",
        "O&#39;Ha<!-- -->ra",
        " ",
        "null",
        "007",
    ]
    teams = "".join(
        f"<team><team_key>{i}</team_key><name lang='en'>{name}</name></team>"
        for i, name in enumerate(names)
    )
    body = f"<fantasy_content><league><teams>{teams}</teams></league></fantasy_content>"
    teams_df = extract.teams(
        decode_responses(saved(make_response(1, "teams", body=body)), "teams")
    )
    decoded = [name for _, name in as_tuples(teams_df, "team_key", "team_name")]
    assert decoded == ["A & B", "a  b", "x<y", "O'Hara", None, "null", "007"]


def test_element_names_are_case_sensitive(saved):
    teams = (
        "<team><team_key>1</team_key><name>real</name><Name>unread</Name><NAME/></team>"
        "<TEAM><team_key>2</team_key></TEAM>"
        "<Y:team xmlns:Y='u'><team_key>3</team_key><name><![CDATA[<Name>]]></name>"
        "<Y:naMe a='b'>unread</Y:naMe ></Y:team>"
    )
    body = f"<fantasy_content><league><teams>{teams}</teams></league></fantasy_content>"
    teams_df = extract.teams(
        decode_responses(saved(make_response(1, "teams", body=body)), "teams")
    )
    assert as_tuples(teams_df, "team_key", "team_name") == [
        ("1", "real"),
        ("3", "<Name>"),
    ]


def test_fields_of_any_name_and_depth_are_flattened(saved):
    picks = (
        "<draft_result/>"
        "<draft_result><Cost> 7 </Cost><y:bid xmlns:y='u'><by>a</by><by/></y:bid></draft_result>"
    )
    league = (
        f"<league><name>outside</name><draft_results>{picks}</draft_results></league>"
    )
    response = make_response(
        1, "draftresults", body=f"<fantasy_content>{league}</fantasy_content>"
    )
    fields_df = flatten_record_fields(saved(response, response))
    actual = as_tuples(fields_df, "record_pos", "field", "field_pos", "value")
    assert actual == [
        (1, "Cost", 0, "7"),
        (1, "bid/by", 0, "a"),
        (1, "bid/by", 1, None),
    ]


def test_valid_xml_edge_cases_can_be_flattened_and_profiled(saved):
    def make_body(fields, version="1.0"):
        return f"<?xml version='{version}'?>{VALID_BODY.replace('<team_key>t1</team_key>', fields)}"

    cases = {
        make_body("<a🙂>x</a🙂>"): ("a🙂", "x"),
        make_body("<b>&#1;</b>", "1.1"): ("b", "\x01"),
        make_body("<c n='/>' m=\"'\" >&#x26;lt;<!--<d>--><?e <?>&amp;\r\n.</c\n>"): (
            "c",
            "&lt;&\n.",
        ),
        make_body("<g n='1'\n/>"): ("g", None),
        make_body("<h><![CDATA[<i>&amp;]]]]><![CDATA[>]]></h>"): ("h", "<i>&amp;]]>"),
    }
    responses_df = saved(
        *(make_response(i, "teams", body=text) for i, text in enumerate(cases))
    )
    assert set(as_tuples(judge_responses(responses_df), "verdict")) == {("ok",)}
    assert as_tuples(flatten_record_fields(responses_df), "field", "value") == list(
        cases.values()
    )
    assert profile_fields(responses_df).count() == len(cases)


def test_game_descriptors_accept_arbitrary_fields(saved):
    fields = "\n <game_id>7</game_id> <blank/>note<deep><er>&lt;</er></deep><season>2030</season>"
    bodies = [
        f"<fantasy_content><game>{inner}</game></fantasy_content>"
        for inner in (fields, "x")
    ]
    responses = [make_response(i, "game", body=body) for i, body in enumerate(bodies)]
    decoded_df = decode_responses(saved(*responses), "game")
    assert as_tuples(decoded_df, "response_id", "verdict") == [
        (0, "ok"),
        (1, "error_document"),
    ]
    assert as_tuples(extract.games(decoded_df), "season", "game_id", "fields") == [
        (2030, "7", ["blank", "deep", "game_id", "season"])
    ]


def test_owner_is_the_first_manager_even_without_a_nickname(saved):
    def make_team(key, *nicknames):
        return {
            "team_key": key,
            "managers": {"manager": [{"nickname": n} for n in nicknames]},
        }

    response = make_response(
        1,
        "standings",
        [make_team("a", "ann", "joe"), make_team("b", None, "joe"), make_team("c")],
    )
    standings_df = extract.standings(decode_responses(saved(response), "standings"))
    assert as_tuples(standings_df, "team_key", "owner") == [
        ("a", "ann"),
        ("b", None),
        ("c", None),
    ]


@pytest.mark.parametrize("max_week, kept", [(16, [1, 2]), (1, [1]), (0, [])])
def test_score_extraction_stops_before_first_invalid_week(saved, max_week, kept):
    scoreboards = [
        make_response(week, "scoreboard", [matchup("a", "b")], week=week)
        for week in (1, 2, 3, 4)
    ]
    invalid_response = make_response(5, "scoreboard", [matchup("a", None)], week=3)
    failed_retry = make_response(6, "scoreboard", week=1, status=500)
    decoded_df = decode_responses(
        saved(*scoreboards, invalid_response, failed_retry), "scoreboard"
    )
    assert (
        sorted(row["week"] for row in as_dicts(extract.scores(decoded_df, max_week)))
        == kept
    )


@pytest.mark.parametrize(
    "chosen, teams", [(None, "ab"), ([], "ab"), ("c", "c"), (["a", "c", "z"], "ac")]
)
def test_rosters_are_filtered_by_selected_teams(saved, chosen, teams):
    teams_response = make_response(9, "teams", [{"team_key": "a"}, {"team_key": "b"}])
    rosters = [
        make_response(i, "roster", [player("p1")], week=1, team_key=key)
        for i, key in enumerate("abc")
    ]
    rosters_df = extract.rosters(
        decode_responses(saved(teams_response, *rosters), *RESOURCES), chosen=chosen
    )
    assert as_tuples(rosters_df, "manager_key") == [(key,) for key in teams]
