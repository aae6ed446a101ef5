"""Joins to lookup tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Left join columns from a lookup table, leaving them null for unmatched rows.

    Both ``on`` (the join keys) and ``columns`` map output column names to lookup column names.
    """
    renamed_df = lookup_df.select(
        *(F.col(old).alias(new) for new, old in {**on, **columns}.items())
    )
    return df.join(renamed_df, list(on), "left")
