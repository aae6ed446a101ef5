"""Completeness metrics and forward filling for missing profile attributes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import timestamp_to_date, days_between
from daybook.functions.values import null_if_placeholder
from daybook.model.log import VERSION_ORDERING
from daybook.operators.chunks import with_last_known
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import ATTRIBUTES, USER_KEY, VERSION_KEY

_FORWARD_FILL_COLUMNS = (
    "exam_id",
    "graduation_year",
    "profession",
    "profession_country_id",
)


def carry_forward_versions(spark: SparkSession, source: str) -> DataFrame:
    """Forward-fill each version's missing study attributes with the user's last known values."""
    versions = Inputs(spark, source).log.select(
        *VERSION_KEY,
        *(null_if_placeholder(name).alias(name) for name in _FORWARD_FILL_COLUMNS),
    )
    n_filled = sum(
        (F.col(name).isNull() & F.col(f"last_known.{name}").isNotNull()).cast("long")
        for name in _FORWARD_FILL_COLUMNS
    )
    filled = with_last_known(versions, VERSION_ORDERING, _FORWARD_FILL_COLUMNS)
    return filled.select(*VERSION_KEY, "last_known.*", n_filled.alias("n_filled"))


def profile_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Count users with each attribute set ever, in their first week and now, by sign-up month."""

    def aggregate_completeness(attribute: str) -> Column:
        is_filled = null_if_placeholder(attribute).isNotNull()
        return F.struct(
            F.lit(attribute).alias("attribute"),
            F.bool_or(is_filled).alias("ever"),
            F.min(F.when(is_filled, F.col("saved"))).alias("first_filled"),
            F.max_by(is_filled, "version").alias("now"),
        )

    return (
        Inputs(spark, source)
        .log.withColumn("saved", timestamp_to_date("updated_at"))
        .groupBy(*USER_KEY)
        .agg(
            F.min(timestamp_to_date("created_at")).alias("signed_up"),
            F.array(*map(aggregate_completeness, ATTRIBUTES)).alias("fields"),
        )
        .select("region", "signed_up", F.inline("fields"))
        .groupBy(
            "region", F.trunc("signed_up", "month").alias("signup_month"), "attribute"
        )
        .agg(
            F.count("*").alias("n_users"),
            F.count_if("ever").alias("n_ever"),
            F.count_if(days_between("signed_up", "first_filled") < 7).alias(
                "n_first_week"
            ),
            F.count_if("now").alias("n_now"),
        )
    )
