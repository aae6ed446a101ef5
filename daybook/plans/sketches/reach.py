"""Distinct users per status, estimated from stored monthly HyperLogLog sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.config import RUN_DATE
from daybook.model import studies
from daybook.operators.intervals import explode_months
from daybook.session import resolve_output_folder
from daybook.sources.inputs import Inputs
from daybook.sources.stored import StoredTable

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def monthly_sketch_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table that stores one HLL sketch of user ids per region, status and month."""
    return StoredTable(spark, f"{output}/status_reach_sketches")


def approx_status_reach(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Estimate the distinct users in each status per month, per year and overall.

    Only the monthly sketches are built from the log. Longer periods are unions of those sketches.
    """
    table = monthly_sketch_table(spark, resolve_output_folder(spark, output))
    table.write(
        explode_months(studies.build_status_timeline(Inputs(spark, source), run_date))
        .groupBy("region", "status", "month")
        .agg(F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"))
    )
    period_starts = {
        "month": F.col("month"),
        "year": F.trunc("month", "year"),
        "all": F.lit(None),
    }
    grains = [
        F.struct(F.lit(grain).alias("grain"), start.cast("date").alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        table.read()
        .select("region", "status", "users", F.inline(F.array(*grains)))
        .groupBy("region", "status", "grain", "period_start")
        .agg(_approx_users())
    )


def estimate_reach(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct users over an inclusive range of months without reading the log.

    Each month is identified by its first day.
    """
    sketches_in_range = sketches.filter(F.col("month").between(first_month, last_month))
    return sketches_in_range.groupBy("region", "status").agg(_approx_users())


def _approx_users() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users")
