"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from daybook.definitions import render_definition
from daybook.plans.sketches.frequent_texts import approx_frequent_occupation_texts
from daybook.plans.sketches.lifetimes import approx_version_lifetimes
from daybook.plans.sketches.reach import (
    approx_status_reach,
    monthly_sketch_table,
    estimate_reach,
)
from tests.tables import add_file, as_tuples, day, query, version, write_tables


@pytest.fixture(params=["dirty_folder", "larger_sample_folder"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows) -> dict:
    return {tuple(row[:-1]): row[-1] for row in rows}


def assert_counts_are_close(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    assert all(abs(estimates[key] - n) <= max(1, 0.04 * n) for key, n in exact.items())


def test_status_reach_is_within_error_bounds(spark, source, tmp_path):
    estimates = index_by_key(
        approx_status_reach(spark, source, output=str(tmp_path)).collect()
    )
    exact = index_by_key(
        as_tuples(query(source, render_definition("exact_status_reach")))
    )
    assert_counts_are_close(estimates, exact)

    sketches_df = monthly_sketch_table(spark, str(tmp_path)).read()
    estimates = index_by_key(
        estimate_reach(sketches_df, day("2020-11-01"), day("2021-02-01")).collect()
    )
    sql = f"""SELECT region, status, count(DISTINCT user_id) FROM ({render_definition("status_spells")})
              WHERE start_date < '2021-03-01' AND end_date >= '2020-11-01' GROUP BY ALL"""
    assert_counts_are_close(estimates, index_by_key(as_tuples(query(source, sql))))


def test_version_lifetime_percentiles_are_within_error_bounds(spark, source):
    exact = index_by_key(
        as_tuples(query(source, render_definition("exact_version_lifetimes")))
    )
    rows = approx_version_lifetimes(spark, source).collect()
    assert {row[:3] for row in rows} == {
        (*key, p) for key in exact for p in (50, 75, 90, 99)
    }
    for region, profession, percentile, n_lifetimes, seconds in rows:
        lifetimes = exact[region, profession]
        assert n_lifetimes == len(lifetimes) and seconds in lifetimes
        assert bisect_left(lifetimes, seconds) * 100 <= (percentile + 1) * n_lifetimes
        assert bisect_right(lifetimes, seconds) * 100 >= (percentile - 1) * n_lifetimes


def assert_frequent_texts_are_found(spark, source: str) -> None:
    exact = dict(
        as_tuples(query(source, render_definition("exact_occupation_text_counts")))
    )
    n_total = sum(exact.values())
    rows = approx_frequent_occupation_texts(spark, source).collect()
    frequent_texts = {row.normalised_text for row in rows}
    assert len(frequent_texts) == len(rows) > 0
    assert frequent_texts >= {text for text, n in exact.items() if n >= 0.002 * n_total}
    for text, estimate, total in rows:
        assert total == n_total and exact[text] >= 0.001 * n_total
        assert abs(estimate - exact[text]) <= 0.001 * n_total


def test_finds_frequent_texts(spark, source):
    assert_frequent_texts_are_found(spark, source)


def test_finds_frequent_texts_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    source = write_tables(tmp_path)
    for part in range(3):
        texts = ["just common enough"] * 80 + ["too rare"] * 39
        texts += [f"rare {part} {n}" for n in range(40_000 - len(texts))]
        add_file(
            source,
            "profile_versions",
            [version(occupation_text=text) for text in texts],
        )
    assert_frequent_texts_are_found(spark, source)
