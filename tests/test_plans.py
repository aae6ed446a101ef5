"""Physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest

from daybook.jobs import JOBS
from daybook.session import default_settings

DAILY_JOBS = [
    "profile_daily",
    "profile_daily_inferred",
    "status_daily",
    "status_daily_inferred",
]


@pytest.fixture
def plan_of(spark, sample_folder, capsys):
    """Provide a function that returns a job's plan lines, with auto-broadcast joins disabled."""

    def explain(job_name: str) -> list[str]:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with default_settings(spark, settings):
            JOBS[job_name](spark, sample_folder).explain()
        return capsys.readouterr().out.splitlines()

    return explain


def get_left_branch(plan: list[str]) -> list[str]:
    """Return the operators from the root to the first scan, along the left side of each join."""
    return plan[
        : next(index for index, line in enumerate(plan) if "FileScan" in line) + 1
    ]


def find_shuffles(lines: list[str]) -> list[str]:
    return [line for line in lines if re.search(r"\bExchange", line)]


@pytest.mark.parametrize("name", DAILY_JOBS)
def test_daily_tables_explode_dates_last_and_shuffle_by_chunk(plan_of, name):
    plan = plan_of(name)
    assert not [
        line
        for line in plan
        if re.search("Python|Cartesian|NestedLoop|SinglePart", line)
    ]
    top_operator = next(line for line in plan[2:] if "Project" not in line)
    assert "Generate explode(sequence(start_date" in top_operator
    shuffles = find_shuffles(get_left_branch(plan))
    assert len(shuffles) == (1 if name.startswith("profile") else 2)
    assert all("_chunk" in line for line in shuffles)


def test_scans_prune_columns_and_push_down_filters(plan_of):
    scans = [line for line in plan_of("validity_intervals") if "FileScan" in line]
    assert not [scan for scan in scans if "profession" in scan]
    assert "GreaterThanOrEqual(version,4096)" in scans[1]
    assert "Not(In(user_id" in get_left_branch(plan_of("profile_daily"))[-1]


@pytest.mark.parametrize(
    "name",
    ["stage_status_crosstab", "status_transitions", "daily_table_reconciliation"],
)
def test_day_weighted_reports_do_not_explode_dates(plan_of, name):
    assert not [line for line in plan_of(name) if "explode(sequence(start_date" in line]
