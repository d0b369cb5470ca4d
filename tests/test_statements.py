"""Check every deterministic query against its DuckDB reference SQL.

The edge-case dataset (`awkward_dir`) uses the `crowded` session to also cover large-data code paths.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from feverline.plans import sql
from feverline.plans.catalog import QUERIES
from tests.comparing import assert_matches_sql

SESSION_FIXTURE_BY_DATASET = {
    "small_dir": "spark",
    "awkward_dir": "crowded",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since they are latency-bound on small tables."""

    def check_query(session, name: str, data_dir: str) -> None:
        assert_matches_sql(QUERIES[name](session, data_dir), name, data_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for params in selected_params:
        name, dataset = params["name"], params["data"]
        session, data_dir = map(
            request.getfixturevalue, (SESSION_FIXTURE_BY_DATASET[dataset], dataset)
        )
        futures[name, dataset] = pool.submit(check_query, session, name, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SESSION_FIXTURE_BY_DATASET)
@pytest.mark.parametrize("name", [name for name in QUERIES if sql.has_statement(name)])
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
