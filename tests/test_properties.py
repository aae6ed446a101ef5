"""Property-based tests of invariants that hold for any log with increasing timestamps."""

from collections import Counter
from datetime import datetime

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from daybook.model.log import VERSION_ORDERING
from daybook.operators.rises import mark_longest_non_decreasing
from daybook.operators.versions import drop_unchanged
from daybook.plans.daily.tables import (
    profile_daily,
    profile_daily_inferred,
    status_daily,
)
from daybook.sources.inputs import Inputs
from tests.tables import (
    OCCUPATIONS,
    row_multiset,
    day,
    inclusive_date_range,
    version,
    write_tables,
)
from tests.test_misdated_versions import kept_by_trying_all_subsets

SAVE_STRATEGY = st.fixed_dictionaries(
    {
        "updated_at": st.datetimes(
            datetime(2020, 1, 1), datetime(2021, 12, 31, 23, 59)
        ),
        "profession": st.sampled_from(["physician", "student", None]),
        "occupation_id": st.integers(1, 7),
        "graduation_year": st.integers(2019, 2023),
    }
)
HISTORY_STRATEGY = st.lists(
    SAVE_STRATEGY, min_size=1, max_size=12, unique_by=lambda save: save["updated_at"]
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(histories=st.lists(HISTORY_STRATEGY, min_size=8, max_size=15))
def test_clean_logs_produce_one_row_per_user_per_day(
    awkward_session, tmp_path_factory, histories
):
    versions = [
        version(
            version_no, region="eu" if user_id % 3 else "us", user_id=user_id, **save
        )
        for user_id, saves in enumerate(histories)
        for version_no, save in enumerate(
            sorted(saves, key=lambda save: save["updated_at"]), start=1
        )
    ]
    folder = tmp_path_factory.mktemp("clean")
    source = write_tables(folder, profile_versions=versions, occupations=OCCUPATIONS)
    dates = inclusive_date_range(day("2020-01-01"), day("2021-12-31"))
    user_days = Counter(
        (user_id, date) for user_id in range(len(histories)) for date in dates
    )
    assert (
        row_multiset(status_daily(awkward_session, source).select("user_id", "date"))
        == user_days
    )

    stated, inferred = (
        row_multiset(
            job(awkward_session, source).drop("occupation_name", "occupation_label")
        )
        for job in (profile_daily, profile_daily_inferred)
    )
    assert Counter(row[2:4] for row in stated.elements()) == user_days
    assert inferred == stated


def test_drop_unchanged_is_idempotent(awkward_session, dirty_folder):
    log_df = Inputs(awkward_session, dirty_folder).versions("profession")
    changes_df = drop_unchanged(log_df, VERSION_ORDERING, ["profession"]).select(
        log_df.columns
    )
    assert row_multiset(
        drop_unchanged(changes_df, VERSION_ORDERING, ["profession"]).select(
            log_df.columns
        )
    ) == row_multiset(changes_df)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=10))
def test_marks_earliest_longest_non_decreasing_subsequence(values):
    pairs = list(enumerate(values))
    marked = [
        pair
        for pair, is_marked in zip(pairs, mark_longest_non_decreasing(values))
        if is_marked
    ]
    assert marked == kept_by_trying_all_subsets(pairs)
