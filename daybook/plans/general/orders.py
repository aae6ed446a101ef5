"""Plans that treat each customer's orders as a version history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.dates import timestamp_to_date, year_of
from daybook.functions.periods import PeriodCalendar, relative_period
from daybook.operators.intervals import END, START, n_days, split_by_period
from daybook.operators.timelines import build_daily_timeline, join_as_of_day
from daybook.sources.inputs import Inputs

ORDER_QUARTERS = PeriodCalendar(date(1995, 1, 1), date(2001, 12, 31), months=3)


def order_priority_periods(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = ORDER_QUARTERS.first_day,
    last_day: date = ORDER_QUARTERS.last_day,
    period_months: int = ORDER_QUARTERS.months,
) -> DataFrame:
    """Count the days each customer spent at each order priority, per calendar period.

    ``relative_period`` starts at 1 in the period of the customer's earliest order.
    """
    calendar = PeriodCalendar(first_day, last_day, period_months)
    timeline = _build_latest_order_timeline(
        Inputs(spark, source).table("orders"), last_day
    )
    timeline = timeline.withColumn(
        "first_day", F.min(START).over(Window.partitionBy("o_custkey"))
    )
    period = F.col("period_no")
    first_period = calendar.period_of(F.col("first_day"))
    return (
        split_by_period(timeline, calendar, "period_no")
        .groupBy(
            "o_custkey",
            period,
            "o_orderpriority",
            calendar.start_of(period).alias("period_start"),
            relative_period(period, first_period, 1).alias("relative_period"),
        )
        .agg(F.sum(n_days()).alias("n_days"))
    )


def shipment_point_in_time(
    spark: SparkSession, source: str, *, bins: PeriodCalendar = ORDER_QUARTERS
) -> DataFrame:
    """Count line items by ship year, own order priority and latest order priority at shipment."""
    inputs = Inputs(spark, source)
    orders = inputs.table("orders")
    line_items = (
        inputs.table("lineitem")
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .select(
            "o_custkey",
            "l_orderkey",
            timestamp_to_date("l_shipdate").alias("ship_day"),
            F.col("o_orderpriority").alias("own_priority"),
        )
    )
    latest_orders = _build_latest_order_timeline(orders, date.max).select(
        "o_custkey",
        START,
        END,
        F.col("o_orderkey").alias("current_key"),
        F.col("o_orderpriority").alias("current_priority"),
    )
    return (
        join_as_of_day(line_items, latest_orders, ["o_custkey"], "ship_day", bins)
        .groupBy(
            year_of("ship_day").alias("ship_year"), "own_priority", "current_priority"
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("current_key") == F.col("l_orderkey")).alias(
                "n_same_order"
            ),
            F.count_if(F.col("current_key").isNull()).alias("n_no_current"),
        )
    )


def _build_latest_order_timeline(orders: DataFrame, last_day: date) -> DataFrame:
    """Build a timeline of each customer's most recent order."""
    valid_orders = orders.dropna(subset=["o_custkey", "o_orderdate"])
    return build_daily_timeline(
        valid_orders, ["o_custkey"], ["o_orderdate", "o_orderkey"], last_day
    )
