"""Segment EU users by their distribution of study statuses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.config import RUN_DATE
from daybook.functions.rules import EU, EU_STATUSES
from daybook.model import studies
from daybook.operators.intervals import n_days
from daybook.operators.kmeans import refine_clusters
from daybook.session import checkpointed
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY


def career_path_clusters(
    spark: SparkSession, source: str, *, n_clusters: int = 6, run_date: date = RUN_DATE
) -> DataFrame:
    """Cluster EU users by the share of days they spent in each status.

    K-means is initialized from each user's longest-held status: the most frequent ones each get
    their own cluster, and all remaining users start in the last cluster.
    """
    statuses = sorted(EU_STATUSES)
    days_per_status = [
        F.when(F.col("status") == status, F.col("days")).otherwise(0)
        for status in statuses
    ]
    shares = F.array(*(F.sum(days) / F.sum("days") for days in days_per_status))
    users = checkpointed(
        studies.build_status_timeline(Inputs(spark, source), run_date)
        .filter(F.col("region") == EU)
        .withColumn("days", n_days())
        .groupBy(*USER_KEY)
        .agg(F.sum("days").alias("n_days"), shares.alias("vector"))
        .withColumn("longest", F.array_position("vector", F.array_max("vector")))
    )
    status_counts = users.groupBy("longest").count().orderBy(F.desc("count"), "longest")
    top_statuses = [row.longest for row in status_counts.take(n_clusters - 1)]
    status_rank = F.array_position(
        F.array(*map(F.lit, top_statuses), "longest"), F.col("longest")
    )
    clustered = refine_clusters(
        users.withColumn("cluster", status_rank - 1), len(statuses), n_clusters
    )
    return clustered.select("user_id", "n_days", "cluster", "sq_distance")
