"""The bitemporal history reproduces the status spells implied by the feed as of each day."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.definitions import render_definition
from daybook.operators import bitemporal
from daybook.plans.statuses.beliefs import bitemporal_status_history, get_spells_as_of
from daybook.session import checkpointed
from tests.tables import (
    as_tuples,
    row_multiset,
    day,
    inclusive_date_range,
    make_delivery,
    query,
    version,
    write_tables,
)


@pytest.mark.parametrize("folder", ["dirty_folder", "sample_folder"])
def test_as_of_spells_match_reference_sql(awkward_session, request, folder):
    source = request.getfixturevalue(folder)
    history_df = bitemporal_status_history(awkward_session, source)
    for as_of in inclusive_date_range(day("2021-12-31"), day("2022-02-01"))[::8]:
        sql = f"""
            WITH profile_feed AS (FROM main.profile_feed WHERE received_at::DATE <= '{as_of}')
            SELECT region, user_id, status, start_date, end_date
            FROM ({render_definition("status_spells", after_feed=True)})"""
        expected = dict.fromkeys(as_tuples(query(source, sql)), 1)
        assert row_multiset(get_spells_as_of(history_df, as_of)) == expected


def test_retracted_and_reinstated_spell_has_two_rows(spark, tmp_path):
    def make_delivery_on(day_of_month: int, delivery_id: int, profession: str) -> dict:
        delivery = make_delivery(delivery_id, 2, "2021-01-01", profession=profession)
        return delivery | {"received_at": datetime(2022, 1, day_of_month)}

    deliveries = [
        make_delivery_on(3, 1, "student"),
        make_delivery_on(5, 4, "physician"),
        make_delivery_on(7, 2, "nurse"),
        make_delivery_on(9, 5, "student"),
    ]
    source = write_tables(
        tmp_path, profile_versions=[version()], profile_feed=deliveries
    )
    history = (
        bitemporal_status_history(spark, source).drop("region", "user_id").collect()
    )
    assert sorted(tuple(map(str, row)) for row in history) == [
        ("A-label", "2021-01-01", "2022-01-31", "2022-01-05", "2022-01-09"),
        ("Unknown DE", "2020-01-01", "2020-12-31", "2022-01-05", "2022-01-09"),
        ("Unknown DE", "2020-01-01", "2022-01-31", "2022-01-09", "None"),
        ("Unknown DE", "2020-01-01", "2022-01-31", "None", "2022-01-05"),
    ]


def collapse_to_ranges(facts_by_day: list[set]) -> Counter:
    """Collapse daily facts into maximal half-open day ranges, as (start, end, *fact) tuples."""
    days_by_fact = defaultdict(list)
    ranges = Counter()
    for day_index, facts in enumerate(facts_by_day):
        for fact in facts:
            days_by_fact[fact].append(day_index)
    for fact, days in days_by_fact.items():
        for _, run in groupby(enumerate(days), lambda pair: pair[1] - pair[0]):
            run = [day_index for _, day_index in run]
            ranges[(run[0], run[-1] + 1, *fact)] += 1
    return ranges


BOUNDS_STRATEGY = st.lists(st.integers(0, 9), min_size=2, max_size=2, unique=True).map(
    sorted
)


@given(
    st.lists(
        st.tuples(BOUNDS_STRATEGY, BOUNDS_STRATEGY, st.integers(1, 2)),
        min_size=1,
        max_size=12,
    )
)
@settings(deadline=None, max_examples=300)
def test_sweeps_match_day_by_day_reference(records):
    rows = [
        [*system_time, start, end - 1, rank, value]
        for rank, (system_time, (start, end), value) in enumerate(records)
    ]
    adjacent_pairs, runs = [], []
    for as_of in range(10):
        active = [n for n, row in enumerate(rows) if row[0] <= as_of < row[1]]
        adjacent_pairs.append(
            set(pairwise([-1, *active, len(rows)])) if active else set()
        )
        candidates_by_day = [
            [n for n in active if rows[n][2] <= valid_day <= rows[n][3]]
            for valid_day in range(10)
        ]
        value_ranges = collapse_to_ranges(
            [
                {(rows[max(candidates)][5],)} if candidates else set()
                for candidates in candidates_by_day
            ]
        )
        runs.append({(start, end - 1, value) for start, end, value in value_ranges})
    assert Counter(bitemporal._sweep_adjacent_pairs(rows)) == collapse_to_ranges(
        adjacent_pairs
    )
    assert Counter(bitemporal._sweep_runs(rows)) == collapse_to_ranges(runs)


def test_sweep_input_grows_linearly_with_daily_updates(spark, tmp_path, monkeypatch):
    original_sweep = bitemporal._swept
    row_counts = Counter()

    def counting_sweep(packed_df, *args):
        packed_df = checkpointed(packed_df)
        row_counts[n_days] += packed_df.agg(F.sum(F.size("items"))).first()[0]
        return original_sweep(packed_df, *args)

    monkeypatch.setattr(bitemporal, "_swept", counting_sweep)
    for n_days in (30, 300):
        update_times = [datetime(2022, 1, 1) + timedelta(days=n) for n in range(n_days)]
        deliveries = [
            make_delivery(
                n, n + 2, str(updated_at), profession=["physician", "student"][n % 2]
            )
            | {"received_at": updated_at}
            for n, updated_at in enumerate(update_times)
        ]
        tables = {"profile_versions": [version()], "profile_feed": deliveries}
        source = write_tables(tmp_path / str(n_days), **tables)
        history_df = bitemporal_status_history(
            spark, source, run_date=day("2022-12-31")
        )
        assert history_df.count() == 2 * n_days + 1
    assert row_counts[300] <= 10 * row_counts[30]
