"""Check that every job with a SQL definition returns the same result as that query."""

import pyarrow as pa
import pytest

from scorebook.definitions import has_sql_definition
from scorebook.jobs import all_jobs
from tests.support import assert_same_rows, run_reference_sql

JOBS = [name for name in all_jobs() if has_sql_definition(name)]


def column_types(table):
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(job_result, data_dir, name):
    actual = job_result(name, data_dir)
    expected = run_reference_sql(name, data_dir)
    assert expected.num_rows > 0
    assert column_types(actual) == column_types(expected)
    assert_same_rows(actual, expected)
