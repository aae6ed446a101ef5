"""Career stages of EU physicians, projected from their most recently reported residency year."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import timestamp_to_date
from daybook.functions.rules import EU, PHYSICIAN, RESIDENCY_YEARS, SPECIALIST
from daybook.model.log import VERSION_ORDERING, filter_known_users
from daybook.model.profiles import with_label_by_name, with_occupation
from daybook.operators.chunks import replicate_per_chunk, with_chunk
from daybook.operators.intervals import END, START
from daybook.operators.stages import backdate_origin, project_stages
from daybook.operators.timelines import overlay_intervals, fill_gaps
from daybook.operators.versions import get_latest_matching_rows, get_latest_rows
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY, VERSION_KEY

CAREER_STAGES = (*RESIDENCY_YEARS, SPECIALIST)
_MONTHS_PER_STAGE = 12


def filter_resident_versions(inputs: Inputs) -> DataFrame:
    """Return versions with an ``updated_at`` and a residency-year occupation, keeping duplicates."""
    labelled = with_occupation(
        inputs.log.filter(F.col("updated_at").isNotNull()), inputs
    )
    in_residency = labelled.filter(F.col("occupation_name").isin(*RESIDENCY_YEARS))
    return in_residency.select(
        *VERSION_KEY, "updated_at", "occupation_name", "profession"
    )


def is_residency_report() -> Column:
    """Check whether a resident version counts as a report, which requires an EU physician."""
    return (F.col("region") == EU) & (F.col("profession") == PHYSICIAN)


def infer_residency_starts(
    inputs: Inputs, excluded_ids: Collection[int], strict: bool = False
) -> DataFrame:
    """Infer each EU physician's residency start date by backdating their latest report.

    By default, every resident version with that report's user id and timestamp yields an origin,
    even if it is in another region. With ``strict``, only the report with the highest version does.
    In both modes the origin is assigned to the EU user, and ``source_region`` records its source.
    """
    if strict:
        reports = filter_resident_versions(inputs).filter(is_residency_report())
        latest = get_latest_rows(
            reports, USER_KEY, ["updated_at", "version"]
        ).withColumns({"source_region": F.col("region"), "strict_choice": F.lit(True)})
    else:
        order_columns = ["updated_at", "version", "region"]
        deduplicated = get_latest_rows(
            filter_resident_versions(inputs), VERSION_KEY, ["updated_at"]
        )
        tied_versions = get_latest_matching_rows(
            deduplicated, ["user_id"], order_columns, is_residency_report()
        )
        latest = tied_versions.join(inputs.accounts.distinct(), list(USER_KEY)).select(
            "latest.region",
            "user_id",
            "version",
            "updated_at",
            "occupation_name",
            F.col("region").alias("source_region"),
            (F.struct(*order_columns) == F.col("latest")).alias("strict_choice"),
        )
    origin_date = backdate_origin(
        timestamp_to_date("reported_at"),
        F.col("occupation_name"),
        CAREER_STAGES,
        _MONTHS_PER_STAGE,
    )
    # Filter by account last, when only one or two rows per physician remain.
    known_user_reports = filter_known_users(latest, inputs, excluded_ids)
    known_user_reports = known_user_reports.withColumnRenamed(
        "updated_at", "reported_at"
    )
    return known_user_reports.withColumn("origin_date", origin_date)


def project_career_stages(
    origins: DataFrame, inputs: Inputs, horizon: date
) -> DataFrame:
    """Project the seven labelled career stages from each origin as half-open date ranges."""
    projected = project_stages(
        origins,
        "origin_date",
        CAREER_STAGES,
        _MONTHS_PER_STAGE,
        horizon,
        "occupation_name",
    )
    return with_label_by_name(projected, inputs, "occupation_name", "occupation_label")


def to_stage_layers(stages: DataFrame) -> DataFrame:
    """Convert stages to the closed, gap-free intervals that ``overlay_intervals`` expects."""
    closed_intervals = stages.select(
        *USER_KEY,
        START,
        F.date_sub(END, 1).alias(END),
        F.col("occupation_name").alias("projected_name"),
        F.col("occupation_label").alias("projected_label"),
    )
    return fill_gaps(closed_intervals, USER_KEY)


def with_projected_occupation(
    intervals: DataFrame, stages: DataFrame, versions: DataFrame
) -> DataFrame:
    """Override the reported occupation in profile intervals with the projected career stage.

    Name and label are coalesced separately, so a stage without a label keeps the reported label.
    ``versions`` can be any table that is cheap to scan and contains every version in ``intervals``.
    """
    layers = replicate_per_chunk(to_stage_layers(stages), versions, VERSION_ORDERING)
    return overlay_intervals(
        with_chunk(intervals, VERSION_ORDERING), layers, VERSION_ORDERING.chunk_keys
    ).withColumns(
        {
            "occupation_name": F.coalesce("projected_name", "occupation_name"),
            "occupation_label": F.coalesce("projected_label", "occupation_label"),
        }
    )
