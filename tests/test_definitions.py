"""Compare each named query with its SQL definition on realistic, edge-case and empty datasets."""

from pathlib import Path

import pytest

from hazeline.definitions import has_sql_definition
from hazeline.registry import named_queries
from tests.comparing import assert_matches_definition

FOLDERS = ("sample", "awkward", "empty")
QUERIES_WITH_DEFINITION = [name for name in named_queries() if has_sql_definition(name)]
QUERIES_WITHOUT_DEFINITION = [
    name for name in named_queries() if not has_sql_definition(name)
]


@pytest.fixture
def runs(request, folder):
    """Start the queries for all selected cases of this test on the dataset and return its query runner."""
    runner = request.getfixturevalue(folder)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.function is request.function
    )
    runner.start(case["name"] for case in cases if case["folder"] == folder)
    return runner


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITION)
@pytest.mark.parametrize("folder", FOLDERS)
def test_query_matches_sql_definition(runs, folder, name):
    assert_matches_definition(runs[name], runs.duckdb, name)
    assert folder == "empty" or runs[name].num_rows > 0


@pytest.mark.parametrize("name", QUERIES_WITHOUT_DEFINITION)
@pytest.mark.parametrize("folder", ["empty"])
def test_query_without_definition_handles_empty_input(runs, name):
    assert runs[name].num_rows == (1 if name == "coverage_approx" else 0)


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, query in named_queries().items()
        if query.__doc__.splitlines()[0] not in docs
    ] == []
