"""Infer each user's most likely career path from stale and conflicting profile values.

The graduation date is estimated by a weighted vote over the user's signals, and the programme's
typical stages are scheduled relative to it. Stage boundaries are then adjusted using the dates on
which the user reported each stage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import timestamp_to_date, month_index_to_date, month_index
from daybook.functions.rules import (
    DEFAULT_RULES,
    PHYSICIAN,
    PROGRAMMES,
    RESIDENCY_YEARS,
    SPECIALIST,
    STUDENT,
)
from daybook.functions.values import first_match, null_if_placeholder
from daybook.model.profiles import with_occupation
from daybook.model.studies import with_exam
from daybook.operators.intervals import END, START
from daybook.plans.learning import clues
from daybook.session import broadcast_if_small, checkpointed
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY

STAGES = ("preclinical", "clinical", "final year", "residency", "practice")
BEFORE_STUDIES = "before studies"
OTHER_CAREER = "other"
UNKNOWN_CAREER = "unknown"

# Offset in months from graduation to each stage's start: for the EU, and by programme elsewhere.
_EU_STAGE_OFFSETS = (-78, -54, -18, 0, 72)
_STAGE_OFFSETS_BY_PROGRAMME = {
    programme.code: (-12 * programme.years, 24 - 12 * programme.years, -12, 0, 48)
    for programme in PROGRAMMES
}
# Weight of the curriculum prior, as an equivalent number of observed stage transitions.
_CURRICULUM_PRIOR_WEIGHT = 20
_RESIDENCY = STAGES.index("residency")
_RESIDENCY_YEAR = "residency_year"
# Signals that directly imply a graduation date, with their lead times in months.
_ANCHOR_SIGNAL_LEADS = {clues.EXAM: 18, clues.STATED_YEAR: 0, _RESIDENCY_YEAR: 0}


def true_career_path_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer each user's most likely career path as six consecutive stages, past and future.

    The first and last stages are open-ended, so every date falls in a stage. ``programme`` is the
    study programme that determines the stage durations, falling back to the region.
    ``graduation_earliest`` and ``graduation_latest`` cover the central 80% of the weighted votes
    for ``graduation_date``, so a wide range indicates conflicting signals.

    Users who only ever reported a non-medical profession get the single stage ``other``, and users
    with no usable signal get ``unknown``. Both have null dates.
    """
    inputs = Inputs(spark, source)
    versions = with_occupation(with_exam(inputs.log, inputs), inputs)
    users = checkpointed(_summarise_user_stages(versions))
    completed_years = (
        F.array_position(F.lit(list(RESIDENCY_YEARS)), F.col("occupation_name")) - 1
    )
    residency_start_month = F.when(
        completed_years >= 0, month_index("updated_at") - 12 * completed_years
    )
    signals = clues.collect_signals(versions, {_RESIDENCY_YEAR: residency_start_month})
    signals = checkpointed(
        signals.drop("cohort").join(users.select(*USER_KEY, "cohort"), list(USER_KEY))
    )
    calibration = clues.calibrate_signals(_with_reference_dates(signals))
    estimates = (
        clues.compute_votes(signals, calibration, default_leads=_ANCHOR_SIGNAL_LEADS)
        .groupBy(*USER_KEY)
        .agg(
            *(
                month_index_to_date(clues.weighted_vote_quantile(n / 10)).alias(
                    f"decile_{n}"
                )
                for n in (1, 5, 9)
            ),
            F.count("*").alias("n_clues"),
        )
        .withColumn("is_medical", F.lit(True))
    )
    careers = users.join(estimates, [*USER_KEY, "is_medical"], "left")
    careers = _with_stage_start_dates(
        careers.join(_aggregate_stage_transitions(calibration), "cohort", "left")
    )

    stage_idx = F.col("place")
    graduation_date = F.get("starts", _RESIDENCY)
    fallback_stage = F.when(F.col("is_medical"), UNKNOWN_CAREER).otherwise(OTHER_CAREER)
    start_dates = F.concat(F.array(F.lit(None).cast("date")), "starts")
    return careers.select(
        "*", F.posexplode_outer(start_dates).alias("place", START)
    ).select(
        *USER_KEY,
        F.col("cohort").alias("programme"),
        F.coalesce(stage_idx + 1, F.lit(1)).cast("long").alias("stage_no"),
        F.coalesce(
            F.get(F.lit([BEFORE_STUDIES, *STAGES]), stage_idx), fallback_stage
        ).alias("stage"),
        START,
        F.date_sub(F.get("starts", stage_idx), 1).alias(END),
        graduation_date.alias("graduation_date"),
        F.least("decile_1", graduation_date).alias("graduation_earliest"),
        F.greatest("decile_9", graduation_date).alias("graduation_latest"),
        F.zeroifnull("n_clues").alias("n_clues"),
    )


def _summarise_user_stages(versions: DataFrame) -> DataFrame:
    """Return each user's ``cohort`` and the ``first`` and ``last`` date they reported each stage.

    Users are assumed to be on a medical career path unless they only report other professions.
    Stages later than the most recently reported one are treated as retracted and ignored.
    """
    profession = F.nullif(F.lower(F.trim("profession")), F.lit(""))
    occupation = F.col("occupation_name")
    stage_cases = [
        (F.lower(F.trim("stage")) == stage, stage_idx)
        for stage_idx, stage in enumerate(STAGES)
    ]
    occupation_cases = [
        (occupation.isin(*RESIDENCY_YEARS), _RESIDENCY),
        (occupation == SPECIALIST, _RESIDENCY + 1),
    ]
    country = F.upper(F.trim(null_if_placeholder("profession_country_id")))
    enriched_versions = versions.withColumn(
        "profession_country_id", country
    ).withColumns(
        {
            "programme": DEFAULT_RULES.programme(),
            "place": F.greatest(
                first_match(stage_cases), first_match(occupation_cases)
            ),
        }
    )

    def last_non_null(col_name: str) -> Column:
        return F.max_by(col_name, F.when(F.isnotnull(col_name), F.col("version")))

    report_dates = [
        F.when(F.col("place") == stage_idx, timestamp_to_date("updated_at"))
        for stage_idx in range(len(STAGES))
    ]
    report_date_aggs = [
        F.when(last_non_null("place") >= stage_idx, agg_fn(report_date)).alias(
            f"{prefix}_{stage_idx}"
        )
        for prefix, agg_fn in (("first", F.min), ("last", F.max))
        for stage_idx, report_date in enumerate(report_dates)
    ]
    return enriched_versions.groupBy(*USER_KEY).agg(
        F.coalesce(F.bool_or(profession.isin(STUDENT, PHYSICIAN)), F.lit(True)).alias(
            "is_medical"
        ),
        F.coalesce(last_non_null("programme"), "region").alias("cohort"),
        *report_date_aggs,
    )


def _with_reference_dates(signals: DataFrame) -> DataFrame:
    """Join signals to the graduation months implied by the user's anchor signals.

    The anchors are the exam date, stated graduation year and residency year. There is no ground
    truth, so each anchor is calibrated against the other two and never against itself.
    """
    lead = first_match(
        [
            (F.col("kind") == kind, months)
            for kind, months in _ANCHOR_SIGNAL_LEADS.items()
        ]
    )
    anchors = signals.filter(lead.isNotNull()).select(
        *USER_KEY,
        F.col("kind").alias("implied_by"),
        (F.col("month") + lead).alias("graduation"),
    )
    return signals.join(anchors, list(USER_KEY)).filter(
        F.col("kind") != F.col("implied_by")
    )


def _aggregate_stage_transitions(calibration: DataFrame) -> DataFrame:
    """Build a per-cohort map from each stage to its observed transition count and lead time."""
    stage_edits = calibration.filter((F.col("kind") == "stage") & F.col("is_edit"))
    map_entries = F.collect_list(F.struct("value", F.struct("n_seen", "lead")))
    edits_by_cohort = stage_edits.filter(F.col("value").isin(*STAGES[1:])).groupBy(
        "cohort"
    )
    return broadcast_if_small(
        edits_by_cohort.agg(F.map_from_entries(map_entries).alias("entries"))
    )


def _with_stage_start_dates(careers: DataFrame) -> DataFrame:
    """Add ``starts``, the start date of each stage, for users with an estimated graduation date.

    A stage starts no later than the date it was first reported. If the user moved to it from the
    previous stage, it starts after that stage was last reported. Old values that were never updated
    impose no constraint, since they may be stale. Other stages shrink to fit, down to half their
    typical duration.
    """

    def curriculum_offset(stage_idx: int) -> Column:
        programme_cases = [
            (F.col("cohort") == code, offsets[stage_idx])
            for code, offsets in _STAGE_OFFSETS_BY_PROGRAMME.items()
        ]
        return first_match(programme_cases, _EU_STAGE_OFFSETS[stage_idx])

    def expected_start(stage_idx: int) -> Column:
        stats = F.try_element_at("entries", F.lit(STAGES[stage_idx]))
        weighted_sum = (
            curriculum_offset(stage_idx) * _CURRICULUM_PRIOR_WEIGHT
            - stats["lead"] * stats["n_seen"]
        )
        smoothed_offset = F.round(
            weighted_sum / (stats["n_seen"] + _CURRICULUM_PRIOR_WEIGHT)
        ).cast("int")
        return F.add_months(
            "decile_5", F.coalesce(smoothed_offset, curriculum_offset(stage_idx))
        )

    def min_duration_days(stage_idx: int) -> Column:
        return (curriculum_offset(stage_idx + 1) - curriculum_offset(stage_idx)) * 15

    def start_lower_bound(stage_idx: int) -> Column:
        prev_last_reported = (
            F.col(f"last_{stage_idx - 1}") if stage_idx else F.lit(None).cast("date")
        )
        return F.when(
            F.isnotnull(f"first_{stage_idx}"), F.date_add(prev_last_reported, 1)
        )

    start_cols = [f"start_{stage_idx}" for stage_idx in range(len(STAGES))]
    for stage_idx, start_col in enumerate(start_cols):
        min_start = (
            F.date_add(start_cols[stage_idx - 1], min_duration_days(stage_idx - 1))
            if stage_idx
            else F.lit(None)
        )
        start = F.greatest(
            expected_start(stage_idx), start_lower_bound(stage_idx), min_start
        )
        careers = careers.withColumn(start_col, F.least(start, f"first_{stage_idx}"))
    for stage_idx in reversed(range(len(STAGES) - 1)):
        start_col, next_start_col = start_cols[stage_idx : stage_idx + 2]
        max_start = F.greatest(
            F.date_sub(next_start_col, min_duration_days(stage_idx)),
            start_lower_bound(stage_idx),
        )
        careers = careers.withColumn(
            start_col, F.least(start_col, max_start, F.date_sub(next_start_col, 1))
        )
    return careers.withColumn(
        "starts", F.when(F.isnotnull("decile_5"), F.array(start_cols))
    )
