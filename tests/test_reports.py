"""Test report jobs on small histories whose results can be computed by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame

from daybook import jobs
from daybook.functions.rules import DEFAULT_RULES
from tests.tables import (
    OCCUPATIONS,
    row_multiset,
    day,
    make_delivery,
    version,
    write_tables,
)

# The main exams fall in the summer 2020, winter 2020 and winter 2021 semesters, respectively.
EXAMS = [
    {"region": "eu", "id": id_, "year": year, "month": month}
    for id_, year, month in [(1, "2020", "10"), (2, "2021", "4"), (3, "2022", "4")]
]
SPECIALITIES = [
    {"region": "eu", "id": n, "name": name} for n, name in enumerate(["Eye", "Skin"])
]

# From 2020 on, user 1 spends 110 days in K, 183 in M2 and 438 in the final year. User 2 postpones
# the exam after 42 days in M2, and then has 141 more in K, 182 in M2 and 256 in the final year.
TWO_STUDENTS = [
    version(exam_id=1, stage="clinical", aspired_speciality_id=0),
    version(user_id=2, exam_id=1, stage="clinical", aspired_speciality_id=0),
    version(2, "2020-06-01", user_id=2, exam_id=2, aspired_speciality_id=1),
    version(3, "2020-06-01 12:00", user_id=2, exam_id=2, aspired_speciality_id=1),
]
FINAL_YEAR = "PJ-M3-A05"

# Version 3 is backdated, so it overlaps the end of version 1. Version 2 has an empty interval.
BACKDATED_VERSIONS = [
    version(stage="a"),
    version(2, "2020-03-01", stage="b"),
    version(3, "2020-02-01", stage="c"),
    version(4, "2020-02-11", stage="c"),
]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Return sorted row tuples, with dates and timestamps as strings and floats rounded."""

    def normalise_value(value):
        if isinstance(value, date):
            return str(value)
        return round(value, 4) if isinstance(value, float) else value

    rows = df.select(*columns or "*").collect()
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [tuple(map(normalise_value, row)) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, versions: list[dict], **tables) -> DataFrame:
        lookups = {
            "exams": EXAMS,
            "specialities": SPECIALITIES,
            "occupations": OCCUPATIONS,
        }
        folder = tmp_path / job.__name__
        source = write_tables(folder, profile_versions=versions, **lookups | tables)
        return job(spark, source).drop("region")

    return run_job


def test_overlaps_resolve_to_highest_version(run):
    assert collect_sorted_rows(run(jobs.resolved_intervals, BACKDATED_VERSIONS)) == [
        (1, "2020-01-01", "2020-01-31", 1),
        (1, "2020-02-01", "2020-02-10", 3),
        (1, "2020-02-11", "2021-12-31", 4),
    ]
    assert collect_sorted_rows(run(jobs.duplicate_day_ranges, BACKDATED_VERSIONS)) == [
        (1, "2020-02-01", "2020-02-29", 2, 29)
    ]


def test_profile_history_merges_unchanged_versions(run):
    history_df = run(jobs.profile_history, BACKDATED_VERSIONS)
    assert collect_sorted_rows(
        history_df, "stage", "start_date", "end_date", "is_current"
    ) == [
        ("a", "2020-01-01", "2020-01-31", False),
        ("c", "2020-02-01", "2021-12-31", True),
    ]


def test_version_gaps_count_missing_versions_found_in_feed(run):
    versions = [version(number) for number in (4, 4, 5, 9)]
    deliveries = [
        make_delivery(1, 7),
        make_delivery(2, 7),
        make_delivery(3, 8),
        make_delivery(4, 2, region=None),
    ]
    assert collect_sorted_rows(
        run(jobs.version_gaps, versions, profile_feed=deliveries)
    ) == [
        (1, 1, 3, 3, 0),
        (1, 6, 8, 3, 2),
    ]


def test_gap_of_exactly_thirty_minutes_continues_session(run):
    versions = [
        version(1, "2020-01-01 23:45:00"),
        version(2, "2020-01-02 00:15:00", stage="a"),
        version(3, "2020-01-02 00:45:01", stage="b"),
        version(4, "2020-01-02 00:50:00", stage="a"),
        version(5, None, stage="c"),
    ]
    assert collect_sorted_rows(run(jobs.edit_sessions, versions)) == [
        (1, 1, "2020-01-01 23:45:00", "2020-01-02 00:15:00", 2, 2, True),
        (1, 2, "2020-01-02 00:45:01", "2020-01-02 00:50:00", 2, 4, False),
    ]


def test_study_funnel_follows_step_order(run):
    assert collect_sorted_rows(run(jobs.study_funnel, TWO_STUDENTS)) == [
        (3, 3, 2, 1, 0),
        (3, 4, 2, 1, 110),
        (3, 5, 2, 1, (293 + 475) / 2),
        (3, 6, 0, 0, None),
    ]


def test_stock_and_flow_balance(run):
    rows = collect_sorted_rows(run(jobs.status_stock_flow, TWO_STUDENTS))
    assert all(
        closing == opening + inflow - outflow
        for *_, opening, inflow, outflow, closing in rows
    )
    assert [row[1:] for row in rows if row[0] == "M2" and any(row[3:5])] == [
        ("2020-04-01", 0, 2, 0, 2),
        ("2020-06-01", 2, 0, 1, 1),
        ("2020-10-01", 1, 1, 1, 1),
        ("2021-04-01", 1, 0, 1, 0),
    ]


def test_status_transitions_are_counted_by_cause(run):
    transitions_df = run(jobs.status_transitions, TWO_STUDENTS)
    assert collect_sorted_rows(
        transitions_df, "month", "from_status", "to_status", "n_by_edit", "n_by_time"
    ) == [
        ("2020-04-01", "K", "M2", 0, 2),
        ("2020-06-01", "M2", "K", 1, 0),
        ("2020-10-01", "K", "M2", 0, 1),
        ("2020-10-01", "M2", FINAL_YEAR, 0, 1),
        ("2021-04-01", "M2", FINAL_YEAR, 0, 1),
    ]


def test_status_durations_and_first_status_days(run):
    assert collect_sorted_rows(run(jobs.status_durations, TWO_STUDENTS)) == [
        ("K", 3, 0, 120.3333, 110, 141, 141),
        ("M2", 3, 0, 135.6667, 182, 183, 183),
        (FINAL_YEAR, 0, 2, None, None, None, None),
    ]
    assert collect_sorted_rows(
        run(jobs.first_status_days, TWO_STUDENTS).filter("user_id = 2")
    ) == [
        (2, "K", "2020-01-01", "2020-10-19", 251, 0),
        (2, "M2", "2020-04-20", "2021-04-19", 224, 110),
        (2, FINAL_YEAR, "2021-04-20", "2021-12-31", 256, 475),
    ]


def test_markov_projection_applies_observed_transition_rates(run):
    # Two of the three observed semesters in M2 ended in a transition. Only user 3 is still in M2.
    versions = [*TWO_STUDENTS, version(created="2021-10-01", user_id=3, exam_id=3)]
    projection_df = run(jobs.status_markov_projection, versions)
    assert collect_sorted_rows(projection_df, "status", "step", "expected_users") == [
        *(("M2", step, round(3**-step, 4)) for step in range(11)),
        *((FINAL_YEAR, step, round(3 - 3**-step, 4)) for step in range(11)),
    ]


def test_speciality_steady_state_with_single_switch(run):
    assert collect_sorted_rows(run(jobs.speciality_switches, TWO_STUDENTS)) == [
        ("Eye", "Skin", 1, 1, 1)
    ]
    # Eye keeps 7.5% of its share and gets half of Skin's, so e = 0.075 e + 0.5 (1 - e).
    shares = collect_sorted_rows(run(jobs.speciality_steady_state, TWO_STUDENTS))
    assert shares == [("Eye", round(0.5 / 1.425, 4)), ("Skin", round(0.925 / 1.425, 4))]


def test_saves_are_attributed_to_status_on_save_date(run):
    assert collect_sorted_rows(run(jobs.save_activity_by_status, TWO_STUDENTS)) == [
        ("K", 361, 3, 4, round(3 / 361, 4)),
        ("M2", 407, 0, 0, 0),
        (FINAL_YEAR, 694, 0, 0, 0),
    ]


def test_reports_weighted_by_days(run):
    stages_df = run(jobs.stage_status_crosstab, TWO_STUDENTS).filter("status = 'K'")
    assert collect_sorted_rows(stages_df, "stage", "n_days", "n_users") == [
        (None, 141, 1),
        ("clinical", 220, 2),
    ]
    specialities_df = run(jobs.top_specialities_by_status, TWO_STUDENTS).filter(
        "status = 'K'"
    )
    assert collect_sorted_rows(specialities_df, "place", "speciality", "n_days") == [
        (1, "Eye", 220),
        (2, "Skin", 141),
    ]


def test_exam_postponements_and_exam_day_candidates(run):
    assert collect_sorted_rows(run(jobs.exam_postponements, TWO_STUDENTS)) == [
        (2, 2, "2020-10-15", "2021-04-15", 1, 1, 136)
    ]
    assert collect_sorted_rows(run(jobs.exam_day_candidates, TWO_STUDENTS)) == [
        (1, "2020-10-15", 2, 1, 1, 1),
        (2, "2021-04-15", 1, 1, 1, 1),
    ]


def test_attribute_change_log_and_forward_fill(run):
    versions = [
        version(1, exam_id=1),
        version(2, exam_id=-1),
        version(3, exam_id=-1, profession=""),
    ]
    assert collect_sorted_rows(
        run(jobs.attribute_change_log, versions).drop("user_id", "updated_at")
    ) == [
        (1, "exam_id", None, "1"),
        (1, "profession", None, "student"),
        (2, "exam_id", "1", "-1"),
        (3, "profession", "student", ""),
    ]
    filled_rows = collect_sorted_rows(
        run(jobs.carry_forward_versions, versions), "n_filled", "exam_id", "profession"
    )
    assert filled_rows == [(n, 1, "student") for n in range(3)]


def test_month_end_headcount_corrects_stale_residency_year(run):
    physician_version = version(
        1, "2020-07-15", profession="physician", occupation_id=1
    )
    headcount_df = run(jobs.occupation_month_end_headcount, [physician_version])
    assert collect_sorted_rows(
        headcount_df.filter("month_end BETWEEN '2021-06-30' AND '2021-07-31'")
    ) == [
        ("2021-06-30", "doctor t1", 1, 1),
        ("2021-07-31", "doctor t1", 1, 0),
        ("2021-07-31", "doctor t2", 0, 1),
    ]


def test_backtest_compares_newly_reported_residency_year_with_projection(run):
    reported_years = [
        ("2018-01-10", 1),
        ("2019-01-10", 2),
        ("2020-06-01", 5),
        ("2020-07-01", 5),
    ]
    versions = [
        version(number, report_date, profession="physician", occupation_id=year)
        for number, (report_date, year) in enumerate(reported_years, start=1)
    ]
    assert collect_sorted_rows(run(jobs.residency_projection_backtest, versions)) == [
        (1, 0, 1, 1, 0.5),
        (1, 2, 1, 1, 0.5),
    ]


def test_semester_segments_and_user_counts(run):
    segments_df = run(jobs.semester_segments, TWO_STUDENTS).filter(
        "user_id = 2 AND semester < 43"
    )
    assert collect_sorted_rows(segments_df.drop("user_id")) == [
        (1, 40, "2020-01-01", "2020-04-19", 9),
        (1, 41, "2020-04-20", "2020-05-31", 10),
        (2, 41, "2020-06-01", "2020-10-19", 9),
        (2, 42, "2020-10-20", "2021-04-19", 10),
    ]
    active_semesters_df = run(jobs.semester_calendar_users, TWO_STUDENTS).filter(
        "n_users > 0"
    )
    counts = collect_sorted_rows(
        active_semesters_df, "semester", "n_intervals", "n_new_users"
    )
    assert counts == [(40, 2, 2), (41, 3, 0), (42, 2, 0), (43, 2, 0), (44, 2, 0)]


def test_historical_and_forecast_headcounts(run):
    assert collect_sorted_rows(
        run(jobs.status_headcount_daily, TWO_STUDENTS).filter("date = '2021-04-19'")
    ) == [
        ("M2", "2021-04-19", 1, 0.5, 2),
        (FINAL_YEAR, "2021-04-19", 1, 0.5, 0),
    ]
    assert collect_sorted_rows(run(jobs.status_forecast, TWO_STUDENTS))[:3] == [
        ("2022-04-20", "A", 1, None),
        ("2022-04-20", FINAL_YEAR, 1, None),
        ("2022-10-20", "A", 2, 1),
    ]
    june_df = run(jobs.speciality_month_end_rollup, TWO_STUDENTS).filter(
        "month_end = '2020-06-30'"
    )
    assert collect_sorted_rows(june_df, "level", "speciality", "n_users") == [
        *((level, None, 2) for level in ("all", "group", "region")),
        ("speciality", "Eye", 1),
        ("speciality", "Skin", 1),
    ]


def test_graduation_cohorts_and_inferred_occupations(run):
    # Candidates for this exam count as graduates from 20 April 2020.
    exams = [{"region": "eu", "id": 1, "year": "2018", "month": "10"}]
    versions = [
        version(exam_id=1, occupation_id=0),
        version(created="2020-12-31", user_id=2, exam_id=1),
        version(user_id=3, profession="physician", occupation_id=1),
    ]
    assert collect_sorted_rows(run(jobs.graduation_cohorts, versions, exams=exams)) == [
        (2020, None, 1, 0, None),
        (2020, 2020, 2, 1, 0.6667),
    ]
    assert collect_sorted_rows(
        run(jobs.stated_vs_inferred_occupation, versions, exams=exams)
    ) == [
        (None, None, "doctor t1", 366, 1),
        ("doctor t1", "doctor t1", None, 366, 1),
        ("doctor t1", "doctor t2", None, 365, 1),
        ("student", None, None, 110, 1),
        ("student", None, "doctor t1", 621, 1),
    ]


def test_programme_year_rolls_over_in_june_or_july(run):
    common_fields = {"region": "us", "graduation_year": 2021}
    versions = [
        version(number, "2020-06-15", profession_country_id=country, **common_fields)
        for number, country in enumerate(["US", "GD", "", None], start=1)
    ]
    assert collect_sorted_rows(
        run(jobs.cohort_status, versions), "version", "programme", "status"
    ) == [
        (1, "US", "4th year"),
        (2, "CB", "5th year"),
        (3, "INT", "5th year"),
        (4, None, "Unknown"),
    ]


def test_data_quality_reports_flag_invalid_and_missing_exams(run):
    exams = [
        {"region": "eu", "id": 1, "year": "2020", "month": "2", "day": "30"},
        {"region": "eu", "id": 2, "year": "2020", "month": "4", "day": "19"},
    ]
    versions = [
        version(created="2021-12-30", user_id=user_id, exam_id=exam_id)
        for user_id, exam_id in enumerate([None, 1, 2, 9, 9])
    ]
    assert collect_sorted_rows(run(jobs.exam_date_check, versions, exams=exams)) == [
        (1, None, "invalid", 1, 1),
        (2, "2020-04-19", "last_day", 1, 1),
    ]
    assert collect_sorted_rows(
        run(jobs.dangling_references, versions, exams=exams)
    ) == [("exam_id", 9, 2, 2)]
    assert collect_sorted_rows(
        run(jobs.unknown_status_causes, versions, exams=exams), "cause", "n_rows"
    ) == [
        ("exam_not_found", 4),
        ("no_exam", 2),
        ("no_exam_date", 2),
        ("no_exam_semester", 2),
    ]


def test_account_activity_completeness_and_reconciliation(run):
    assert collect_sorted_rows(run(jobs.busy_accounts, TWO_STUDENTS * 2)) == [
        (1, 2, 1, 1, 1, False),
        (2, 1, 3, 2, 2, False),
    ]
    stages_df = run(jobs.profile_completeness, TWO_STUDENTS).filter(
        "attribute = 'stage'"
    )
    assert collect_sorted_rows(stages_df) == [("2020-01-01", "stage", 2, 2, 2, 1)]
    accounts = [{"region": "eu", "id": 1}]
    assert collect_sorted_rows(
        run(jobs.daily_table_reconciliation, TWO_STUDENTS, user_accounts=accounts)
    ) == [(2, 0, 0, 731, "2020-01-01", "no_account")]


def test_both_corrections_can_be_disabled(spark, tmp_path):
    # The exam is on a semester's last day, and 14 semesters before the end of 2021.
    source = write_tables(
        tmp_path,
        profile_versions=[version(created="2021-12-31", exam_id=1)],
        exams=[{"region": "eu", "id": 1, "year": "2015", "month": "4", "day": "19"}],
        occupations=OCCUPATIONS,
    )
    assert collect_sorted_rows(jobs.status_daily_corrected(spark, source))[0][4:] == (
        "A",
        "DOCTOR T5",
        24,
        2021,
    )
    uncorrected_df = jobs.status_daily_corrected(spark, source, rules=DEFAULT_RULES)
    assert row_multiset(uncorrected_df) == row_multiset(
        jobs.status_daily_inferred(spark, source)
    )


@pytest.fixture
def other_logs(tmp_path) -> str:
    def make_records(columns: str, *rows: tuple) -> list[dict]:
        return [dict(zip(columns.split(), row)) for row in rows]

    return write_tables(
        tmp_path,
        orders=make_records(
            "o_orderkey o_custkey o_orderdate o_orderpriority",
            (1, 7, datetime(1996, 1, 21), "low"),
            (2, 7, datetime(1996, 3, 11), "none"),
            (3, 7, datetime(1996, 3, 11), "high"),
        ),
        lineitem=make_records(
            "l_orderkey l_shipdate",
            *(
                (1, datetime(1996, *month_day))
                for month_day in [(1, 20), (1, 21), (3, 10), (3, 11)]
            ),
            (9, datetime(1996, 1, 1)),
        ),
        events=make_records(
            "event_id ts user_id event_type",
            (1, datetime(2024, 1, 28), 1, "view"),
            (2, datetime(2024, 1, 29), 1, "view"),
            (3, datetime(2024, 1, 30), 1, "sale"),
            (4, datetime(2024, 1, 30), 1, "click"),
            (5, datetime(2024, 1, 31), 2, "view"),
        ),
    )


def test_line_items_join_latest_order_as_of_ship_date(spark, other_logs):
    assert collect_sorted_rows(jobs.shipment_point_in_time(spark, other_logs)) == [
        (1996, "low", None, 1, 0, 1),
        (1996, "low", "high", 1, 0, 0),
        (1996, "low", "low", 2, 2, 0),
    ]


def test_order_priority_periods_with_custom_calendars(spark, other_logs):
    def collect_periods(
        first_day: str, last_day: str, period_months: int
    ) -> list[tuple]:
        calendar = {
            "first_day": day(first_day),
            "last_day": day(last_day),
            "period_months": period_months,
        }
        return collect_sorted_rows(
            jobs.order_priority_periods(spark, other_logs, **calendar).drop("o_custkey")
        )

    assert collect_periods("1995-11-01", "1996-04-30", 2) == [
        (2, "low", "1996-01-01", 1, 40),
        (3, "high", "1996-03-01", 2, 51),
        (3, "low", "1996-03-01", 2, 10),
    ]
    assert collect_periods("1996-03-01", "1996-03-20", 1) == [
        (1, "high", "1996-03-01", None, 10),
        (1, "low", "1996-03-01", None, 10),
    ]


def test_event_state_daily_with_custom_keys_ordering_and_tracked_columns(
    spark, other_logs
):
    def collect_states(**options) -> list[tuple]:
        rows = collect_sorted_rows(jobs.event_state_daily(spark, other_logs, **options))
        return [
            (key, int(state_date[-2:]), value, int(since[8:10]))
            for key, state_date, value, since in rows
        ]

    view_states = [(1, 28, "view", 28), (1, 29, "view", 28)]
    assert collect_states() == [
        *view_states,
        (1, 30, "click", 30),
        (1, 31, "click", 30),
        (2, 31, "view", 31),
    ]
    assert collect_states(order=["ts"], run_date=day("2024-01-30")) == [
        *view_states,
        (1, 30, "sale", 30),
    ]
    states_by_type = collect_states(keys=["event_type"], tracked=["user_id"])
    assert states_by_type[-2:] == [("view", 30, 1, 28), ("view", 31, 2, 31)]


def test_time_to_physician_censors_students_at_end_of_observation(run):
    def make_user_versions(
        user_id: int, entered_at: str, converted_at: str | None = None
    ) -> list[dict]:
        physician_versions = [
            version(2, converted_at, user_id=user_id, profession="physician")
        ]
        return [
            version(1, entered_at, user_id=user_id),
            *physician_versions[: bool(converted_at)],
        ]

    # User 3 is observed for 15 days. User 5 converts on the day of entry, which does not count.
    versions = make_user_versions(1, "2021-01-01", "2021-01-11") + make_user_versions(
        2, "2021-03-01", "2021-03-21"
    )
    versions += make_user_versions(3, "2021-12-16") + make_user_versions(
        4, "2021-12-11", "2022-01-05"
    )
    versions += make_user_versions(
        5, "2021-06-01", "2021-06-01 12:00"
    ) + make_user_versions(6, None, "2021-01-01")
    assert collect_sorted_rows(run(jobs.time_to_physician, versions)) == [
        (10, 5, 1, 0.8),
        (20, 3, 1, 0.5333),
    ]


def test_restatement_lists_users_affected_by_label_exam_or_account_changes(run):
    december = {"created": "2021-12-01"}
    versions = [
        version(**december, aspired_speciality_id=0),
        version(2, "2021-12-11", aspired_speciality_id=1),
        version(**december, user_id=2, exam_id=3),
        version(**december, user_id=3),
    ]
    accounts = [{"region": "eu", "id": id_} for id_ in (1, 2, 3)]
    restatement_df = run(
        jobs.lookup_change_restatement,
        versions,
        user_accounts=accounts[:2] * 2,
        earlier_user_accounts=accounts,
        earlier_specialities=[SPECIALITIES[0] | {"name": "eye"}, SPECIALITIES[1]],
        earlier_exams=[*EXAMS[:2], EXAMS[2] | {"year": "2023"}],
        earlier_occupations=OCCUPATIONS,
    )
    label_changed = (1, 31, 31, 10, 10, "2021-12-01", "2021-12-10")
    exam_rescheduled = (2, 31, 31, 31, 31, "2021-12-01", "2021-12-31")
    account_removed = (3, 31, 0, 31, 0, "2021-12-01", "2021-12-31")
    assert collect_sorted_rows(restatement_df) == [
        ("profile_daily", *label_changed),
        ("profile_daily", *account_removed),
        ("profile_daily_inferred", *label_changed),
        ("profile_daily_inferred", *account_removed),
        ("status_daily", *exam_rescheduled),
        ("status_daily_inferred", *exam_rescheduled),
    ]


def test_refresh_counts_changed_days_by_inferred_occupation(run):
    # Winter 2021 is the fourteenth semester. A late-arriving version makes the user a physician.
    refresh_df = run(
        jobs.status_daily_inferred_refresh,
        [version(created="2021-12-01", exam_id=1)],
        exams=[{"region": "eu", "id": 1, "year": "2020", "month": "1"}],
        profile_feed=[
            make_delivery(1, 2, "2021-12-22", exam_id=1, profession="physician")
        ],
    )
    assert collect_sorted_rows(refresh_df) == [
        (1, None, 0, 41, 0, 41, "2021-12-22", "2022-01-31"),
        (1, "DOCTOR T1", 31, 21, 10, 0, "2021-12-22", "2021-12-31"),
    ]
