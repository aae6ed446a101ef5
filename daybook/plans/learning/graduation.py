"""Graduation year imputation from indirect signals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.config import RUN_DATE
from daybook.functions.values import clamp, div
from daybook.model.studies import with_exam
from daybook.plans.learning import clues
from daybook.plans.learning.roles import TRAINING, assign_dataset_role
from daybook.session import checkpointed
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY


def impute_graduation_year(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict a graduation year for users who state none, and for held-out users to measure error.

    A user's own stated graduation years are excluded from their prediction. Users with no usable
    signal default to the year of the run date.
    """
    inputs = Inputs(spark, source)
    users = (
        inputs.log.groupBy(*USER_KEY)
        .agg(
            F.max_by(clues.plausible_year("graduation_year"), "version").alias(
                "stated_year"
            )
        )
        .withColumn("role", assign_dataset_role("stated_year"))
    )
    is_training = F.col("role") == TRAINING
    signals = clues.collect_signals(with_exam(inputs.log, inputs))
    indirect_signals = checkpointed(signals.filter(F.col("kind") != clues.STATED_YEAR))
    training_users = users.filter(is_training).withColumn(
        "graduation", clues.mid_year_month(F.col("stated_year"))
    )
    votes = clues.compute_votes(
        indirect_signals,
        clues.calibrate_signals(indirect_signals.join(training_users, list(USER_KEY))),
    )
    estimates = votes.groupBy(*USER_KEY).agg(
        div(clues.weighted_vote_quantile(0.5), 12).alias("year")
    )
    predicted_year = clamp(
        F.coalesce("year", F.lit(run_date.year)), clues.FIRST_YEAR, clues.LAST_YEAR
    )
    return (
        users.filter(~is_training)
        .join(estimates, list(USER_KEY), "left")
        .select(
            *USER_KEY, "role", "stated_year", predicted_year.alias("predicted_year")
        )
    )
