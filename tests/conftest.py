"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from scorebook.jobs import all_jobs
from scorebook.session import build_session
from scorebook.sources.written import WrittenTable
from tests.brute_force import BruteForce
from tests.odd_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # The suite runs hundreds of tiny jobs, so favour fast start-up over peak throughput.
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    """Directory of generated tables for two or three leagues."""
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def usual_dir():
    """Directory of generated tables for about twenty leagues."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small tables in which nearly every row is an edge case."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["usual", "odd"])
def data_dir(request):
    """Parametrize a test over the generated and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def job_result(spark, request):
    """Look up a job's output for a dataset, running the module's other jobs on it concurrently."""
    job_names = {
        item.callspec.params["name"]: None
        for item in request.session.items
        if item.module is request.module and "job_result" in item.fixturenames
    }

    def run_job(name, data_dir):
        return all_jobs()[name](spark, data_dir).toArrow()

    @cache
    def submit_jobs(data_dir):
        return {name: pool.submit(run_job, name, data_dir) for name in job_names}

    pool = ThreadPoolExecutor(4)
    yield lambda name, data_dir: submit_jobs(data_dir).pop(name).result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def plain(data_dir):
    """Brute-force reference extraction of the responses in `data_dir`."""
    return BruteForce(data_dir)


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_batches(configure):
    """Shrink Arrow batches so that groups span batch boundaries, as they do on large data."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")


@pytest.fixture
def large_inputs(configure):
    """Disable automatic broadcast joins to simulate large tables, and print plans in full."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "10000")
    configure("spark.sql.debug.maxToStringFields", "1000")


@pytest.fixture
def stop_at(monkeypatch):
    """Run an action, injecting a failure between a table's file write and its commit."""

    def run_with_commit_failure(action, table, part=None):
        original_commit = WrittenTable._commit

        def commit_or_fail(self, rows, added, *args):
            if self.folder.path.endswith(f"/{table}") and (
                part is None or part in added
            ):
                raise OSError("stopped on purpose")
            original_commit(self, rows, added, *args)

        with monkeypatch.context() as patch:
            patch.setattr(WrittenTable, "_commit", commit_or_fail)
            with pytest.raises(OSError, match="stopped on purpose"):
                action()

    return run_with_commit_failure
