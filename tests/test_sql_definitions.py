"""Test that every job with a SQL definition returns exactly the same rows as that query."""

import pytest

from starloom.queries.definitions import load_sql_definitions
from tests.support.frames import to_multiset
from tests.support.sql import run_sql

DEFINITIONS = load_sql_definitions()


@pytest.mark.jobs(*DEFINITIONS)
def test_job_matches_sql_definition(job, data_dir, result):
    expected = to_multiset(run_sql(data_dir, DEFINITIONS[job]))
    assert expected, "the archive gives this job nothing to show"
    assert result == expected
