"""Compare each SQL-expressible query with its reference SQL in DuckDB, on typical and edge-case data."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import CollectedResult, collect_result
from tillhouse.catalog import QUERIES
from tillhouse.crosscheck import load_sql_statements

STATEMENTS = load_sql_statements()
SETTINGS = {
    "small_dir": {},
    # Force large-cluster plans, and use a time zone whose DST gap falls on a date in this dataset.
    "awkward_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
    },
}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future[CollectedResult]]]:
    """Run the selected cases concurrently in separate sessions, since a single query leaves most cores idle."""
    data_dirs = {dataset: request.getfixturevalue(dataset) for dataset in SETTINGS}

    def run_query(name: str, data: str) -> CollectedResult:
        session = spark.newSession()
        for key, value in SETTINGS[data].items():
            session.conf.set(key, value)
        return collect_result(QUERIES[name](session, data_dirs[data]))

    module_items = (item for item in request.session.items if item.path == request.path)
    selected_cases = [
        item.callspec.params for item in module_items if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_query_is_documented():
    guide = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    entries = (
        f"`{name}` | {' '.join(query.__doc__.split())}"
        for name, query in QUERIES.items()
    )
    assert [entry for entry in entries if entry not in guide] == []
