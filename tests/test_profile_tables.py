"""Tests for the daily profile tables, using small histories with hand-computed results."""

from collections import Counter

import pytest

from daybook.functions.rules import RESIDENCY_YEARS
from daybook.plans.careers.residency import (
    career_stages,
    occupation_timeline,
    residency_origins,
)
from daybook.plans.daily.snapshot import user_snapshot
from daybook.plans.daily.tables import profile_daily, profile_daily_inferred
from tests.tables import OCCUPATIONS, get_value_changes, day, version, write_tables


def january_days_by_version(spark, folder, *saves) -> dict[int, list[int]]:
    """Return the days of January 2020 covered by each version, with a run date of January 7."""
    versions = [
        version(version_no, updated, stage=str(version_no))
        for version_no, updated in saves
    ]
    source = write_tables(folder, profile_versions=versions)
    days_by_version = {}
    for row in (
        profile_daily(spark, source, run_date=day("2020-01-07"))
        .orderBy("date")
        .collect()
    ):
        days_by_version.setdefault(int(row.stage), []).append(row.date.day)
    return days_by_version


@pytest.mark.parametrize(
    ("saves", "expected"),
    [
        pytest.param(
            [(1, "2020-01-03"), (2, "2020-01-05")],
            {1: [1, 2, 3, 4], 2: [5, 6, 7]},
            id="version 1 starts at creation",
        ),
        pytest.param(
            [(2, "2020-01-05")], {2: [5, 6, 7]}, id="another first version does not"
        ),
        pytest.param(
            [(1, "2020-01-01"), (2, "2020-01-05 08:00"), (3, "2020-01-05 17:00")],
            {1: [1, 2, 3, 4], 3: [5, 6, 7]},
            id="the last save of a day wins",
        ),
        pytest.param(
            [(1, "2020-01-01"), (2, None), (3, "2020-01-05")],
            {1: [1, 2, 3, 4, 5, 6, 7], 3: [5, 6, 7]},
            id="a null time leaves the version before it open",
        ),
        pytest.param(
            [(1, "2020-01-01"), (2, "2020-01-06"), (3, "2020-01-03")],
            {1: [1, 2, 3, 4, 5], 3: [3, 4, 5, 6, 7]},
            id="a backdated version repeats days",
        ),
        pytest.param(
            [(1, "2020-01-01"), (2, "2020-01-10")],
            {1: [1, 2, 3, 4, 5, 6, 7, 8, 9]},
            id="the run date cuts nothing off",
        ),
        pytest.param(
            [(1, "2020-01-03"), (1, "2020-01-03")],
            {1: [1, 2, 3, 4, 5, 6, 7]},
            id="a repeated row counts once",
        ),
    ],
)
def test_versions_cover_expected_days(spark, tmp_path, saves, expected):
    assert january_days_by_version(spark, tmp_path, *saves) == expected


def test_only_known_users_appear_and_unmatched_ids_get_null_label(spark, tmp_path):
    users = [("eu", 1), ("eu", 2), ("us", 1), ("eu", 23560), ("us", 23560)]
    source = write_tables(
        tmp_path,
        profile_versions=[
            version(region=r, user_id=id_, occupation_id=0) for r, id_ in users
        ],
        user_accounts=[
            {"region": r, "id": id_} for r, id_ in users + users if id_ != 2
        ],
        occupations=OCCUPATIONS,
    )

    def collect_labels(**options) -> list[tuple]:
        rows = profile_daily(
            spark, source, run_date=day("2020-01-01"), **options
        ).collect()
        return sorted((row.user_guid, row.occupation_label) for row in rows)

    assert collect_labels() == [("eu_1", "STUDENT"), ("us_1", None)]
    assert collect_labels(excluded_ids=[1]) == [
        ("eu_23560", "STUDENT"),
        ("us_23560", None),
    ]
    assert len(collect_labels(excluded_ids=[])) == 4


def make_report_version(
    residency_year: int, version_no=1, updated="2019-03-10", **fields
) -> dict:
    fields = {"profession": "physician", "occupation_id": residency_year, **fields}
    return version(version_no, updated, created="2017-01-01", **fields)


def test_inferred_career_overrides_stated_occupation_until_horizon(spark, tmp_path):
    source = write_tables(
        tmp_path, profile_versions=[make_report_version(3)], occupations=OCCUPATIONS
    )
    rows = profile_daily_inferred(spark, source, run_date=day("2030-01-02")).collect()
    assert get_value_changes(rows, "occupation_name") == [
        ("2017-01-01", "doctor t3"),
        *(
            (f"{2017 + year_offset}-03-10", name)
            for year_offset, name in enumerate(RESIDENCY_YEARS)
        ),
        ("2023-03-10", "specialist"),
        ("2030-01-01", "doctor t3"),
    ]
    assert all(row.occupation_label == row.occupation_name.upper() for row in rows)


def test_stage_without_label_falls_back_to_stated_label(spark, tmp_path):
    source = write_tables(
        tmp_path,
        profile_versions=[make_report_version(3)],
        occupations=OCCUPATIONS[:-1],
    )
    options = {"run_date": day("2024-06-01"), "specialist_horizon": day("2024-01-01")}
    rows = (
        profile_daily_inferred(spark, source, **options)
        .filter("date >= '2023-03-10'")
        .collect()
    )
    assert get_value_changes(rows, "occupation_name") == [
        ("2023-03-10", "specialist"),
        ("2024-01-01", "doctor t3"),
    ]
    assert {row.occupation_label for row in rows} == {"DOCTOR T3"}


def test_leap_day_is_preserved_only_if_origin_is_in_leap_year(spark, tmp_path):
    reports = [
        make_report_version(year, updated="2020-02-29", user_id=year) for year in (1, 2)
    ]
    source = write_tables(tmp_path, profile_versions=reports, occupations=OCCUPATIONS)
    stages = career_stages(spark, source).collect()
    starts = {(row.user_id, row.stage_no): str(row.start_date) for row in stages}
    assert [starts[1, n] for n in (1, 2, 5)] == [
        "2020-02-29",
        "2021-02-28",
        "2024-02-29",
    ]
    assert [starts[2, n] for n in (1, 2, 6)] == [
        "2019-02-28",
        "2020-02-28",
        "2024-02-28",
    ]


def test_tied_reports_duplicate_days_unless_strict(spark, tmp_path):
    source = write_tables(
        tmp_path,
        profile_versions=[
            make_report_version(3),
            make_report_version(2, 2),
            make_report_version(1, 7, region="us", profession=None),
        ],
        occupations=[
            *OCCUPATIONS,
            {"region": "us", "id": 1, "name": "doctor t1", "label": "Z"},
        ],
    )

    def count_names_on_report_date(**options) -> Counter:
        rows = profile_daily_inferred(spark, source, **options)
        rows = rows.filter("region = 'eu' AND date = '2019-03-10'").collect()
        return Counter(row.occupation_name for row in rows)

    assert count_names_on_report_date() == {
        "doctor t1": 1,
        "doctor t2": 1,
        "doctor t3": 1,
    }
    assert count_names_on_report_date(strict=True) == {"doctor t2": 1}
    origins = residency_origins(spark, source).collect()
    assert {row.version: row.strict_choice for row in origins} == {
        1: False,
        2: True,
        7: False,
    }
    timeline_df = occupation_timeline(spark, source, run_date=day("2019-12-31"))
    rows = sorted(timeline_df.filter("region = 'eu'").collect())
    assert [tuple(map(str, row[2:])) for row in rows] == [
        ("2017-01-01", "2018-03-09", "doctor t3", "stated"),
        ("2018-03-10", "2019-03-09", "doctor t1", "inferred"),
        ("2019-03-10", "2019-12-31", "doctor t2", "inferred"),
    ]


def test_snapshot_returns_state_as_of_date(spark, tmp_path):
    versions = [
        version(1, stage="clinical"),
        version(2, "2020-03-01", stage="final year"),
    ]
    source = write_tables(tmp_path, profile_versions=versions)

    def collect_snapshot(date_str: str) -> list[tuple]:
        rows = user_snapshot(spark, source, snapshot_date=day(date_str)).collect()
        return [(row.profile_version, row.stage, row.status_version) for row in rows]

    assert collect_snapshot("2019-12-31") == []
    assert collect_snapshot("2020-02-29") == [(1, "clinical", 1)]
    assert collect_snapshot("2020-03-01") == [(2, "final year", 1)]
