"""Compare every report that has an exact result against its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from officepulse.catalog import reports
from officepulse.definitions import has_definition
from tests.support import assert_matches_reference_sql

REPORTS = reports()


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward, samples):
    """Run the selected comparisons concurrently, since query planning dominates their runtime."""
    folders = {"awkward": awkward, "sample": samples / "sf0.01"}

    def compare(name: str, data: str) -> int:
        return assert_matches_reference_sql(
            REPORTS[name](spark, folders[data]), name, folders[data]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {(case["name"], case["data"]): pool.submit(compare, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(filter(has_definition, REPORTS)))
@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_report_matches_reference_sql(comparisons, name, data):
    rows_compared = comparisons[name, data].result()
    assert rows_compared > 0
