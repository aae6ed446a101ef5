"""Most frequent free-text occupations, estimated with frequent-items sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.text import normalize_text
from daybook.sources.inputs import Inputs

# For n rows, a sketch that tracks m items overcounts by at most this factor times n / m.
_ERROR_FACTOR = 3.5
# Pre-merge the per-task sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def approx_frequent_occupation_texts(
    spark: SparkSession, source: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find free-text occupations that are frequent enough to add to the lookup table.

    The result includes every text with at least ``min_share`` of the rows and none with less than
    half that share. The log is scanned once, and the long tail of rare texts is never shuffled.
    """
    max_items_tracked = math.ceil(_ERROR_FACTOR / (min_share / 4))
    threshold = min_share * 3 / 4
    combine_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        Inputs(spark, source)
        .log.filter(F.col("occupation_text").rlike(r"[^ \t\r\n]"))
        .select(
            normalize_text("occupation_text").alias("text"),
            F.spark_partition_id().alias("task"),
        )
        .groupBy(F.col("task") % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(text, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Group by a constant: unlike a global aggregate, this skips the estimate on empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(
                f"approx_top_k_estimate({combine_sql}, {max_items_tracked}) AS counts"
            ),
            F.sum("n").alias("n_total"),
        )
        .select(F.inline("counts").alias("normalised_text", "approx_count"), "n_total")
        .filter(F.col("approx_count") >= F.col("n_total") * threshold)
    )
