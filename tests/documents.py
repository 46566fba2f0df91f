"""Building XML responses. Everything built with these helpers is made up for the tests."""

from xml.sax.saxutils import escape

# Path from the root to each resource's repeated element.
LIST_PATHS = {
    "game": "game",
    "teams": "league/teams/team",
    "standings": "league/standings/teams/team",
    "scoreboard": "league/scoreboard/matchups/matchup",
    "roster": "team/roster/players/player",
    "draftresults": "league/draft_results/draft_result",
    "settings": "league/settings/stat_categories/stats/stat",
    "players": "league/players/player",
}


def make_element(tag, value) -> str:
    """Serialise `value` as XML: dicts become children, lists repeat the tag, None is omitted."""
    if value is None:
        return ""
    if isinstance(value, list):
        return "\n".join(make_element(tag, item) for item in value)
    if isinstance(value, dict):
        return (
            f"<{tag}>{''.join(make_element(*child) for child in value.items())}</{tag}>"
        )
    return f"<{tag}>{escape(str(value))}</{tag}>"


def document(resource, items, team_name=None) -> str:
    """Build a valid XML response body containing `items`."""
    section, *nested_tags = LIST_PATHS[resource].split("/")
    content = items
    for tag in reversed(nested_tags):
        content = {tag: content}
    if resource == "roster":
        content["name"] = team_name
    root = f'<fantasy_content xmlns="urn:test">\n{make_element(section, content)}\n</fantasy_content>'
    return f'<?xml version="1.0" encoding="UTF-8"?>\n{root}'


def make_response(response_id, resource, items=(), team_name=None, **columns) -> dict:
    """Build a response row with status 200 for league `390.l.1`, unless overridden by `columns`."""
    return {
        "response_id": response_id,
        "resource": resource,
        "league_key": "390.l.1",
        "week": None,
        "team_key": None,
        "player_keys": None,
        "status": 200,
        "body": document(resource, list(items), team_name),
    } | columns


def matchup(
    team_1_key, team_2_key, team_1_points=None, team_2_points=None, **fields
) -> dict:
    """Build a matchup entry for a scoreboard response."""
    team_scores = [(team_1_key, team_1_points), (team_2_key, team_2_points)]
    teams = [
        {"team_key": key, "team_points": {"total": points}}
        for key, points in team_scores
    ]
    return fields | {"teams": {"team": teams}}


def player(key, name=None, points=None, stats=(), **fields) -> dict:
    """Build a player entry for a roster or batched stats response."""
    entries = [{"stat_id": stat_id, "value": value} for stat_id, value in stats]
    return {
        "player_key": key,
        "name": {"full": name},
        "player_points": {"total": points},
        "player_stats": {"stats": {"stat": entries}},
    } | fields
