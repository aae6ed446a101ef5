"""Gap-based sessionization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import epoch_seconds
from daybook.functions.values import to_sort_keys


def sessionize(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Group each key's rows into sessions in which no gap between rows exceeds ``gap_seconds``.

    The first ``order_by`` column must be the timestamp. Returns one row per session, with
    ``session_no``, ``started_at``, ``ended_at``, ``n_rows`` and its ``last`` row as a struct.

    Rows in the same ``gap_seconds``-wide time bucket always share a session. They are
    pre-aggregated, so the window sees only one row per bucket, even for hot keys.
    """
    time_col = order_by[0]
    value_cols = [c for c in df.columns if c not in keys]
    time_bucket = F.floor(epoch_seconds(F.col(time_col)) / gap_seconds).alias("_slot")
    buckets_df = df.groupBy(time_bucket, *keys).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        F.count("*").alias("n_rows"),
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("last"),
    )
    window = Window.partitionBy(*to_sort_keys(keys)).orderBy("started_at")
    gap = F.col("started_at") - F.lag("ended_at").over(window)
    new_session_flag = F.when(
        gap <= F.make_dt_interval(secs=F.lit(gap_seconds)), 0
    ).otherwise(1)
    return (
        buckets_df.withColumn("_opens", new_session_flag)
        .withColumn("session_no", F.sum("_opens").over(window))
        .groupBy(*to_sort_keys(keys), "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_rows").alias("n_rows"),
            F.max_by("last", "ended_at").alias("last"),
        )
    )
