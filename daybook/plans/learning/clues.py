"""Extract, calibrate and combine signals that predict a user's graduation month.

A signal is an observation with a month, such as the month of the main exam or the month in which
the user first reported a stage. Each signal type's lead time (months before graduation) and spread
are learned from users with a known graduation date. A user's signals are then combined in a vote
weighted by inverse variance.

Medians are used throughout for robustness to stale values and outliers. They are exact, and cheap
to compute because Spark only keeps one count per distinct month.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import month_index
from daybook.functions.values import first_match, null_if_placeholder
from daybook.session import broadcast_if_small
from daybook.sources.schemas import USER_KEY

FIRST_YEAR, LAST_YEAR = 2000, 2030
EXAM = "exam"
STATED_YEAR = "graduation_year"
SIGN_UP = "sign_up"

# Signals with the same key share a calibration. A cohort is a region or a subset of one.
SIGNAL_KEY = ("cohort", "kind", "value", "is_edit")

_REPORTED_COLUMNS = ("stage", "profession", "occupation_id", "study_objective_id")
# A floor on each signal's spread, and a penalty that widens it for small samples.
_MIN_SPREAD_MONTHS, _UNSEEN_SPREAD_MONTHS = 4, 48
_DEFAULT_SPREAD_MONTHS = 12


def plausible_year(year_col: str) -> Column:
    return F.when(F.col(year_col).between(FIRST_YEAR, LAST_YEAR), F.col(year_col))


def mid_year_month(year: Column) -> Column:
    """Return the month index of July in the given year."""
    return year * 12 + 6


def collect_signals(
    versions: DataFrame, extra_signals: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per user and ``SIGNAL_KEY``, with the signal's ``month``.

    ``versions`` must include the exam columns. Date signals use the latest stated value. Reported
    values use the month they first appeared, because later copies may be stale. ``is_edit`` is true
    if the value first appeared after version 1, which suggests the user had just reached that
    state. ``extra_signals`` maps additional signal kinds to month expressions, for which each
    user's earliest month is used.
    """
    updated_month = month_index("updated_at")
    extra_signals = extra_signals or {}
    date_signals = {
        **extra_signals,
        EXAM: month_index("exam_date"),
        STATED_YEAR: mid_year_month(plausible_year("graduation_year")),
        SIGN_UP: F.coalesce(month_index("created_at"), updated_month),
    }
    signal_specs = [(kind, F.lit(""), month) for kind, month in date_signals.items()]
    signal_specs += [
        (kind, F.lower(F.trim(null_if_placeholder(kind))), updated_month)
        for kind in _REPORTED_COLUMNS
    ]
    signal_structs = F.array(
        *(
            F.struct(
                F.lit(kind).alias("kind"), value.alias("value"), month.alias("month")
            )
            for kind, value, month in signal_specs
        )
    )
    is_reported_value = F.col("kind").isin(*_REPORTED_COLUMNS)
    month = (
        F.when(is_reported_value, F.min_by("month", "version"))
        .when(F.col("kind").isin(*extra_signals), F.min("month"))
        .otherwise(F.max_by("month", "version"))
    )
    return (
        versions.select(*USER_KEY, "version", F.inline(signal_structs))
        .dropna()
        .groupBy(*USER_KEY, "kind", "value")
        .agg(
            (is_reported_value & (F.min("version") > 1)).alias("is_edit"),
            month.alias("month"),
        )
        .withColumn("cohort", F.col("region"))
    )


def calibrate_signals(labelled_signals: DataFrame) -> DataFrame:
    """Estimate the median ``lead`` and the ``spread`` per signal key from known ``graduation``s."""
    p16, median, p84 = (F.col("quantiles")[i] for i in range(3))
    spread = (
        (p84 - p16) / 2 + _MIN_SPREAD_MONTHS + _UNSEEN_SPREAD_MONTHS / F.col("n_seen")
    )
    quantiles = F.percentile(F.col("graduation") - F.col("month"), [0.16, 0.5, 0.84])
    return broadcast_if_small(
        labelled_signals.groupBy(*SIGNAL_KEY)
        .agg(quantiles.alias("quantiles"), F.count("*").alias("n_seen"))
        .select(
            *SIGNAL_KEY,
            "n_seen",
            F.round(median).cast("long").alias("lead"),
            spread.alias("spread")
        )
    )


def compute_votes(
    signals: DataFrame,
    calibration: DataFrame,
    default_leads: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add ``vote``, the predicted graduation month. Drop signals with no learned or default lead."""
    lead = F.col("lead")
    default_cases = [
        (F.col("kind") == kind, months)
        for kind, months in (default_leads or {}).items()
    ]
    return (
        signals.join(calibration, list(SIGNAL_KEY), "left")
        .withColumn(
            "vote",
            F.col("month") + first_match([(lead.isNotNull(), lead), *default_cases]),
        )
        .filter(F.isnotnull("vote"))
        .fillna({"spread": _DEFAULT_SPREAD_MONTHS})
    )


def weighted_vote_quantile(quantile: float) -> Column:
    """Return an aggregate expression for the weighted quantile of the votes, as a month index."""
    # Inverse-variance weights, scaled to integers so the result does not depend on row order.
    weight = F.ceil(1e6 / F.col("spread") ** 2)
    return F.round(F.percentile("vote", quantile, weight)).cast("long")
