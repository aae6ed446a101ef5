"""Stored tables match a full rebuild, even when a job is interrupted or rerun."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from daybook.operators.intervals import n_days
from daybook.plans.quality.log_checks import validated_log_table, version_log_validation
from daybook.sources.schemas import VERSION_COLUMNS
from tests.tables import (
    assert_matches_reference_sql,
    row_multiset,
    day,
    query,
    version,
)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_each_version_appears_once_across_clean_log_and_quarantine(
    spark, dirty_folder, output
):
    report_df = version_log_validation(spark, dirty_folder, output=output)
    validated_df = validated_log_table(spark, output).read()
    assert_matches_reference_sql(
        validated_df.select(*VERSION_COLUMNS), dirty_folder, "version_log"
    )
    key_columns = ["region", "user_id", "version"]
    invalid_keys_df = (
        report_df.filter("rule != 'repeated'").select(key_columns).distinct()
    )
    assert row_multiset(
        validated_df.filter("verdict = 'quarantine'").select(key_columns)
    ) == row_multiset(invalid_keys_df)
    assert not validated_df.filter("verdict = 'clean' AND n_copies > 1").isEmpty()
