"""Version lifetimes, estimated with quantile sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import seconds_between
from daybook.model.log import VERSION_ORDERING
from daybook.operators.chunks import with_next
from daybook.sources.inputs import Inputs

# The relative rank error of an estimate is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def approx_version_lifetimes(
    spark: SparkSession, source: str, *, percentiles: Sequence[int] = (50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the seconds between a user's saves, by region and profession."""
    updated_at = F.col("updated_at")
    next_updated_at = F.col("next.updated_at")
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        seconds_between(updated_at, next_updated_at), fractions, _PERCENTILE_ACCURACY
    )
    percentile_map = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<long>"), "estimates"
    )
    versions = Inputs(spark, source).versions("updated_at", "profession")
    return (
        with_next(versions, VERSION_ORDERING, ["updated_at"])
        .filter(updated_at <= next_updated_at)
        .groupBy("region", "profession")
        .agg(F.count("*").alias("n_lifetimes"), estimates.alias("estimates"))
        .select("*", F.explode(percentile_map).alias("percentile", "approx_seconds"))
        .select("region", "profession", "percentile", "n_lifetimes", "approx_seconds")
    )
