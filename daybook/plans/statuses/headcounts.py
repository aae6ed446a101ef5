"""Users per status over time, using running totals of entries and exits instead of user-days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.config import RUN_DATE
from daybook.model import studies
from daybook.operators.intervals import END, START, expand_daily, explode_months
from daybook.operators.timelines import compute_coverage
from daybook.sources.inputs import Inputs

_DAYS_IN_52_WEEKS = 364


def status_headcount_daily(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count users per status and day, with their regional share and the count 52 weeks earlier."""
    timeline = studies.build_status_timeline(Inputs(spark, source), run_date)
    daily_counts = expand_daily(
        compute_coverage(timeline, ["region", "status"], "n_users")
    )
    region_total = F.sum("n_users").over(Window.partitionBy("region", "date"))
    n_users_year_ago = F.sum("n_users").over(
        Window.partitionBy("region", "status")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-_DAYS_IN_52_WEEKS, -_DAYS_IN_52_WEEKS)
    )
    return daily_counts.select(
        "region",
        "status",
        "date",
        "n_users",
        (F.col("n_users") / region_total).alias("share"),
        F.coalesce(n_users_year_ago, F.lit(0)).alias("n_users_year_ago"),
    )


def status_stock_flow(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute monthly opening, entry, exit and closing counts per status up to the run date."""
    events = F.array(
        F.struct(F.col(START).alias("day"), F.lit(True).alias("enters")),
        F.struct(F.date_add(END, 1).alias("day"), F.lit(False).alias("enters")),
    )
    flows = (
        studies.build_status_spells(Inputs(spark, source), run_date)
        .select("region", "status", F.inline(events))
        .groupBy("region", "status", F.trunc("day", "month").alias(START))
        .agg(
            F.count_if("enters").alias("entered"),
            F.count_if(~F.col("enters")).alias("left"),
        )
        .filter(F.col(START) <= run_date)
    )
    month_window = Window.partitionBy("region", "status").orderBy(START)
    # Carry each closing balance forward through the following months with no entries or exits.
    balances = flows.withColumns(
        {
            END: F.coalesce(
                F.date_sub(F.lead(START).over(month_window), 1), F.lit(run_date)
            ),
            "n_closing": F.sum(F.col("entered") - F.col("left")).over(month_window),
        }
    )
    n_entered, n_left = (
        F.when(F.col("month") == F.col(START), F.col(flow_column)).otherwise(0)
        for flow_column in ("entered", "left")
    )
    return explode_months(balances).select(
        "region",
        "status",
        "month",
        (F.col("n_closing") - n_entered + n_left).alias("n_opening"),
        n_entered.alias("n_entered"),
        n_left.alias("n_left"),
        "n_closing",
    )
