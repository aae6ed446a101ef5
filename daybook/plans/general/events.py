"""Daily state snapshots from a generic event log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.chunks import CHUNK, Ordering
from daybook.operators.intervals import expand_daily
from daybook.operators.timelines import build_daily_timeline
from daybook.operators.versions import drop_unchanged
from daybook.sources.inputs import Inputs

EVENTS_RUN_DATE = date(2024, 1, 31)


def event_state_daily(
    spark: SparkSession,
    source: str,
    *,
    keys: Sequence[str] = ("user_id",),
    order: Sequence[str] = ("ts", "event_id"),
    tracked: Sequence[str] = ("event_type",),
    run_date: date = EVENTS_RUN_DATE,
) -> DataFrame:
    """Return each key's end-of-day tracked values and the time they last changed.

    The first column in ``order`` must be the event time. Tracked columns break any remaining ties.
    """
    time_col = order[0]
    sort_cols = list(dict.fromkeys([*order, *tracked]))
    events = Inputs(spark, source).table("events", extra_columns=[*keys, *sort_cols])
    events = events.select(*keys, *sort_cols).dropna(subset=[*keys, time_col])
    changes = drop_unchanged(events, Ordering(keys, sort_cols), tracked).drop(CHUNK)
    states = build_daily_timeline(changes, keys, sort_cols, run_date)
    return expand_daily(states).select(
        *keys, "date", *tracked, F.col(time_col).alias(f"since_{time_col}")
    )
