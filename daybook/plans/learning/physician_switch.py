"""Predict which students will change their profession to physician within a year."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import month_index
from daybook.functions.rules import PHYSICIAN, STUDENT
from daybook.functions.values import clamp, to_sort_keys
from daybook.model.studies import STUDY_ATTRIBUTES, with_exam
from daybook.plans.learning.clues import plausible_year
from daybook.session import checkpointed
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY

_STATE_COLUMNS = (
    "updated_at",
    "stage",
    "occupation_id",
    "study_objective_id",
    *STUDY_ATTRIBUTES,
)
# L2 regularization strength, expressed as a number of training examples.
_PRIOR_STRENGTH = 3.0


def predict_physician_switch(
    spark: SparkSession,
    source: str,
    *,
    cutoff_year: int = 2020,
    training_years: int = 3,
) -> DataFrame:
    """Return a score and the actual outcome for each student at the end of ``cutoff_year``.

    A logistic regression is trained on year-end snapshots of students from the preceding years.
    Features only use versions saved up to their own cutoff, so scores are point-in-time correct.
    """
    years = range(cutoff_year - training_years, cutoff_year + 1)
    features = _feature_columns()
    students = _get_year_end_students(Inputs(spark, source), years).withColumns(
        features
    )
    students = checkpointed(
        students.select(*USER_KEY, "year", "became_physician", *features)
    )
    # Aggregate identical examples into one weighted row, so training never rescans the students.
    training_df = checkpointed(
        students.filter(F.col("year") < cutoff_year)
        .groupBy(*features, F.col("became_physician").cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    scored = _score_candidates(
        students.filter(F.col("year") == cutoff_year), training_df, list(features)
    )
    return scored.select(*USER_KEY, "became_physician", "score")


def _get_year_end_students(inputs: Inputs, years: range) -> DataFrame:
    """Return each user's highest version as of each year end, filtered to students."""
    saved_year = F.col("saved_in")

    def build_year_end_snapshot(year: int) -> Column:
        is_physician_next_year = (saved_year == year + 1) & F.col(
            "profession"
        ).eqNullSafe(PHYSICIAN)
        return F.struct(
            F.lit(year).alias("year"),
            F.max_by(
                F.struct(*_STATE_COLUMNS), F.when(saved_year <= year, F.col("version"))
            ).alias("state"),
            F.bool_or(is_physician_next_year).alias("became_physician"),
        )

    students = (
        inputs.log.withColumn("saved_in", F.year("updated_at"))
        .filter(saved_year <= years[-1] + 1)
        .groupBy(*to_sort_keys(USER_KEY))
        .agg(F.array(*map(build_year_end_snapshot, years)).alias("year_ends"))
        .select(*USER_KEY, F.inline("year_ends"))
        .select(*USER_KEY, "year", "became_physician", "state.*")
        .filter(F.col("profession") == STUDENT)
    )
    return with_exam(students, inputs)


def _feature_columns() -> dict[str, Column]:
    """Return categorical features for a student's progress to graduation and recent activity."""
    cutoff_month = F.col("year") * 12 + 11
    months_since_exam = cutoff_month - month_index("exam_date")
    categories = {
        "stage": F.lower(F.trim("stage")),
        "occupation": F.concat("region", F.lit(" "), "occupation_id"),
        "objective": F.concat("region", F.lit(" "), "study_objective_id"),
        "half_years_since_exam": clamp(F.floor(months_since_exam / 6), -1, 4),
        "years_to_graduation": clamp(
            plausible_year("graduation_year") - F.col("year"), -1, 3
        ),
        "half_years_idle": clamp(
            F.floor((cutoff_month - month_index("updated_at")) / 6), 0, 3
        ),
    }
    return {
        f"{name}_category": F.coalesce(value.cast("string"), F.lit(""))
        for name, value in categories.items()
    }


def _score_candidates(
    candidates: DataFrame, training_df: DataFrame, feature_cols: list[str]
) -> DataFrame:
    totals = training_df.agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
    ).first()
    n_examples, n_positive = (total or 0 for total in totals)
    if n_positive in (0, n_examples):
        # The training set is empty or has a single class, so fall back to the smoothed base rate.
        return candidates.withColumn(
            "score", F.lit((n_positive + 1) / (n_examples + 2))
        )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=2**14
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_STRENGTH / n_examples,
        standardization=False,
        maxIter=30,
    )
    model = Pipeline(stages=[hasher, regression]).fit(training_df)
    return model.transform(candidates).withColumn(
        "score", vector_to_array("probability")[1]
    )
