"""Tests for jobs whose tasks fail partway and are retried, simulating executor loss."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from officepulse import Tables
from officepulse.catalog import reports
from tests.support import assert_matches_reference_sql


def with_failing_first_attempts(tables: Tables) -> Tables:
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    def load_table(name):
        return tables[name].mapInArrow(fail_first_attempt, tables[name].schema)

    return Tables(tables.spark, load_table)


@pytest.mark.parametrize(
    "name",
    [
        "export_file_audit",
        "office_history_merge",
        "postcode_district_demand",
        "visitor_skill_transitions",
    ],
)
def test_task_retry_does_not_drop_or_duplicate_rows(spark, awkward, name):
    tables = with_failing_first_attempts(Tables.from_folder(spark, awkward))
    assert_matches_reference_sql(reports()[name](spark, tables), name, awkward)
