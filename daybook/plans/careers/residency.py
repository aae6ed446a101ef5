"""Career projections from reported residency years, and comparisons with stated occupations."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.config import EXCLUDED_USER_IDS, RUN_DATE, SPECIALIST_HORIZON
from daybook.functions.dates import timestamp_to_date, full_years_between
from daybook.functions.rules import DEFAULT_RULES, EU
from daybook.functions.values import user_guid
from daybook.model import careers, studies
from daybook.model.log import (
    VERSION_ORDERING,
    filter_known_users,
    build_version_timeline,
)
from daybook.model.profiles import with_occupation
from daybook.operators.chunks import with_previous
from daybook.operators.intervals import END, START, clip, n_days, explode_month_ends
from daybook.operators.timelines import (
    align_timelines,
    compute_coverage,
    merge_adjacent,
    overlay_intervals,
)
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY, VERSION_KEY


def residency_origins(
    spark: SparkSession,
    source: str,
    *,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
) -> DataFrame:
    """Return each EU physician's latest reported residency year and its implied start date.

    All tied rows are kept. ``strict_choice`` flags the row to use when a single career per user
    is required.
    """
    return careers.infer_residency_starts(Inputs(spark, source), excluded_ids).select(
        "user_id",
        "source_region",
        "version",
        "occupation_name",
        "reported_at",
        "origin_date",
        "strict_choice",
    )


def career_stages(
    spark: SparkSession,
    source: str,
    *,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
    specialist_horizon: date = SPECIALIST_HORIZON,
) -> DataFrame:
    """Project six residency years and the specialist stage from each residency start date.

    Unlike in other intervals, ``end_date`` is exclusive.
    """
    inputs = Inputs(spark, source)
    return careers.project_career_stages(
        careers.infer_residency_starts(inputs, excluded_ids), inputs, specialist_horizon
    ).select(
        user_guid().alias("user_guid"),
        "user_id",
        "source_region",
        "version",
        "stage_no",
        "occupation_name",
        "occupation_label",
        START,
        END,
    )


def occupation_timeline(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
) -> DataFrame:
    """Build one occupation timeline per user, with projected occupations overriding stated ones."""
    projected_name = F.col("projected_name")
    segments = _build_occupation_timeline(
        Inputs(spark, source), run_date, excluded_ids
    ).withColumns(
        {
            "occupation_name": F.coalesce(projected_name, "occupation_name"),
            "source": F.when(projected_name.isNull(), "stated").otherwise("inferred"),
        }
    )
    value_cols = ["occupation_name", "source"]
    return merge_adjacent(segments, USER_KEY, value_cols).select(
        *USER_KEY, START, END, *value_cols
    )


def occupation_month_end_headcount(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
) -> DataFrame:
    """Count users by stated and corrected occupation at each month end up to the run date.

    The difference between the counts shows how much stale profiles overstate the early residency
    years.
    """
    segments = _build_occupation_timeline(Inputs(spark, source), run_date, excluded_ids)
    occupations = segments.withColumns(
        {
            "n_stated": F.col("occupation_name"),
            "n_corrected": F.coalesce("projected_name", "occupation_name"),
        }
    )
    metrics = ["n_stated", "n_corrected"]
    occupations = occupations.unpivot(
        ["region", START, END], metrics, "figure", "occupation_name"
    )
    counts = compute_coverage(occupations, ["region", "occupation_name", "figure"], "n")
    return (
        explode_month_ends(clip(counts, last=run_date))
        .groupBy("region", "month_end", "occupation_name")
        .agg(
            *(
                F.sum((F.col("figure") == m).cast("int") * F.col("n")).alias(m)
                for m in metrics
            )
        )
    )


def residency_projection_backtest(
    spark: SparkSession,
    source: str,
    *,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
) -> DataFrame:
    """Backtest career projections against the residency year that each physician reported next.

    Each change in the reported year is compared with the projection from the previous report.
    ``years_off`` is the reported stage minus the projected stage, so it is positive when the
    projection lags. ``years_apart`` is the number of full years between the two reports.
    """
    inputs = Inputs(spark, source)
    reported_year = F.array_position(
        F.lit(list(careers.CAREER_STAGES)), F.col("occupation_name")
    )
    reports = careers.filter_resident_versions(inputs).filter(
        careers.is_residency_report()
    )
    reports = reports.select(
        *VERSION_KEY,
        timestamp_to_date("updated_at").alias("day"),
        reported_year.alias("year"),
    )
    years_apart = full_years_between(F.col("previous.day"), F.col("day"))
    projected_year = F.least(
        F.col("previous.year") + years_apart, F.lit(len(careers.CAREER_STAGES))
    )
    changes = with_previous(reports, VERSION_ORDERING, ["day", "year"]).filter(
        (F.col("year") != F.col("previous.year"))
        & (F.col("day") >= F.col("previous.day"))
    )
    total_reports_per_gap = F.sum("n_reports").over(Window.partitionBy("years_apart"))
    return (
        filter_known_users(changes, inputs, excluded_ids)
        .groupBy(
            years_apart.alias("years_apart"),
            (F.col("year") - projected_year).alias("years_off"),
        )
        .agg(
            F.count("*").alias("n_reports"),
            F.count_distinct("user_id").alias("n_users"),
        )
        .withColumn("share", F.col("n_reports") / total_reports_per_gap)
    )


def stated_vs_inferred_occupation(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
) -> DataFrame:
    """Count EU user-days by stated, projected and semester-implied occupation.

    Shows where the two inference methods agree with the stated occupation and with each other.
    """
    inputs = Inputs(spark, source)
    inputs = inputs.replacing(profile_versions=inputs.log.filter(F.col("region") == EU))
    implied_occupation = DEFAULT_RULES.graduate_occupation(
        F.col("status"), F.col("user_semester")
    )
    graduates = (
        studies.build_status_timeline(inputs, run_date)
        .select(*USER_KEY, START, END, implied_occupation.alias("from_semester"))
        .filter(F.col("from_semester").isNotNull())
    )
    return (
        align_timelines(
            _build_occupation_timeline(inputs, run_date, excluded_ids),
            graduates,
            USER_KEY,
        )
        .withColumnsRenamed(
            {"occupation_name": "stated", "projected_name": "from_report"}
        )
        .groupBy("stated", "from_report", "from_semester")
        .agg(
            F.sum(n_days()).alias("n_days"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )


def _build_occupation_timeline(
    inputs: Inputs, run_date: date, excluded_ids: Collection[int]
) -> DataFrame:
    """Build a timeline of the stated ``occupation_name`` and ``projected_name`` for known users."""
    timeline = build_version_timeline(inputs.log, run_date, "occupation_id")
    timeline = merge_adjacent(timeline, USER_KEY, ["occupation_id"])
    stated_timeline = with_occupation(
        filter_known_users(timeline, inputs, excluded_ids), inputs
    )
    residency_starts = careers.infer_residency_starts(inputs, excluded_ids, strict=True)
    stage_layers = careers.to_stage_layers(
        careers.project_career_stages(residency_starts, inputs, SPECIALIST_HORIZON)
    )
    segments = overlay_intervals(stated_timeline, stage_layers, USER_KEY)
    return segments.select(*USER_KEY, START, END, "occupation_name", "projected_name")
