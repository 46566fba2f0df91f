"""Tests for output tables and scratch directories."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from scorebook.operators.upkeep import require_unique
from scorebook.plans.extraction import compact_response_files
from scorebook.sources.folders import Location, Scratch, create_scratch_folder
from scorebook.sources.response_files import ResponseArchive
from scorebook.sources.written import LayeredTable
from tests.documents import document
from tests.support import as_tuples, written


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "league_key string, value int"
    )


def test_failed_write_preserves_previous_version(spark, rows, tmp_path):
    table = written(spark, tmp_path).replace(rows(("a", 1)), note="first")
    failing_df = spark.range(4).selectExpr(
        "'b' AS league_key", "int(10 div (3 - id)) AS value"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, note="second")
    reopened = written(spark, tmp_path)
    assert as_tuples(reopened.read(), "value") == [(1,)]
    assert reopened.progress == {"note": "first"}


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        written(spark, tmp_path).read()


def test_latest_manifest_is_found_across_version_directories(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr("scorebook.sources.written._NOTES_PER_FOLDER", 2)
    table = written(spark, tmp_path)
    template_df = rows(("a", 1))
    for _ in range(22):
        table.create_like(template_df)
    table.replace(template_df, note="last")
    # Simulate a writer that stopped just before committing its manifest.
    (tmp_path / "_versions" / "000000012").mkdir()
    assert written(spark, tmp_path).progress == {"note": "last"}


def test_concurrent_writer_is_rejected(spark, rows, tmp_path):
    first_writer = written(spark, tmp_path)
    second_writer = written(spark, tmp_path)
    first_writer.replace(rows(("a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.replace(rows(("a", 2)))


def test_writer_deletes_only_its_own_superseded_directories(spark, rows, tmp_path):
    written(spark, tmp_path).replace(rows(("a", 0)))
    table = written(spark, tmp_path)
    for value in (1, 2, 3):
        table.replace(rows(("a", value)))
    remaining_df = spark.read.parquet(str(tmp_path / "rows-*"))
    assert as_tuples(remaining_df, "value") == [(0,), (2,), (3,)]


def test_replace_groups_does_not_rewrite_existing_files(spark, rows, tmp_path):
    leagues = [f"390.l.{i}" for i in range(40)] + [None]
    table = LayeredTable(Location(spark, tmp_path))
    initial_parts = table.replace(rows(*((league, 0) for league in leagues))).parts

    table = LayeredTable(Location(spark, tmp_path))
    groups_df = rows(("390.l.1", 0), ("390.l.2", 0), (None, 0)).select("league_key")
    table.replace_groups(groups_df, rows(("390.l.1", 5), ("390.l.1", 6), (None, 7)))
    assert initial_parts.items() <= table.parts.items()
    assert as_tuples(written(spark, tmp_path).read(), "value") == [(0,)] * 38 + [
        (5,),
        (6,),
        (7,),
    ]
    assert as_tuples(table.read_groups(groups_df), "value") == [(5,), (6,), (7,)]
    with pytest.raises(ValueError):
        table.upsert(rows(("390.l.1", 5)), ["league_key", "value"])


def test_layer_compaction_preserves_rows(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr("scorebook.sources.written.MAX_LAYERS", 3)
    monkeypatch.setattr("scorebook.sources.written._LEAGUES_IN_A_FILTER", 2)
    rng = random.Random(0)
    expected = {f"{390 + i % 2}.l.{rng.random()}": 0 for i in range(5000)}
    hot_keys = list(expected)[:5]
    table = LayeredTable(Location(spark, tmp_path))
    initial_parts = table.replace(rows(*expected.items())).parts
    for value in range(1, 8):
        deleted, updated = rng.sample(hot_keys, 2)
        expected.pop(deleted, None)
        expected[updated] = value
        table.replace_groups(
            rows((deleted, 0), (updated, 0)).drop("value"), rows((updated, value))
        )
        assert len({part.split("/")[0] for part in table.parts}) <= 3
    assert initial_parts.items() <= table.parts.items()
    assert as_tuples(table.read(), "league_key", "value") == sorted(expected.items())
    actual_df = table.read_groups(rows(*((key, 0) for key in hot_keys)).drop("value"))
    assert dict(actual_df.collect()) == {
        key: expected[key] for key in hot_keys if key in expected
    }


def test_scratch_retains_only_latest_iteration(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with Scratch("loop") as scratch:
        state_df = scratch.hold(spark.range(1))
        for _ in range(3):
            state_df = scratch.replace(state_df, state_df.selectExpr("id + 1 AS id"))
        assert (
            state_df.first().id == 3 and len(list(checkpoint_dir.glob("*/loop-*"))) == 1
        )
    assert not list(checkpoint_dir.glob("*/loop-*"))


def test_duplicate_keys_are_reported(rows):
    require_unique(rows(("a", 1), ("b", 1)), ["league_key"])
    with pytest.raises(ValueError, match="'value': 1"):
        require_unique(rows(("a", 1), ("b", 1)), ["value"])


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_compacts_externally_written_response_files(spark, tmp_path):
    # The second file is deliberately not UTF-8.
    files = {
        "scoreboard/league_key=a%2Fb+c/week=3/7.xml": document(
            "scoreboard", []
        ).encode(),
        "teams/league_key=/8.xml": b"\xff\xfe<",
        "teams/league_key=x/notes.xml": b"<notes/>",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(content)
    listing_df = compact_response_files(spark, str(tmp_path))
    assert as_tuples(
        listing_df, "response_id", "resource", "league_key", "week", "verdict"
    ) == [
        (7, "scoreboard", "a/b+c", 3, "ok"),
        (8, "teams", "", None, "malformed"),
    ]


def test_response_files_are_archived_in_league_batches(spark, tmp_path):
    leagues = ["a", "a*", "b[1]", "c", "d"]
    for response_id, league in enumerate(leagues):
        (tmp_path / f"teams/league_key={league}").mkdir(parents=True)
        (tmp_path / f"teams/league_key={league}/{response_id}.xml").write_text("<a/>")
    archive = ResponseArchive(Location(spark, tmp_path / "packed"))
    archived_df = archive.pack(Location(spark, tmp_path), leagues_at_once=2).read()
    assert as_tuples(archived_df, "response_id", "league_key") == list(
        enumerate(leagues)
    )
