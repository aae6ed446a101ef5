"""Skew-safe aggregations and joins that attach group-level values to each row."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.session import are_few, checkpointed

NUM_SALTS = 1024


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    having: Column | None = None,
    **aggregations: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add aggregates like a window over ``keys`` would, without sending a whole group to one task.

    Each aggregation is a (function, column) pair. The function must be able to merge its own
    partial results, as sum, min and max can. Each group is salted by ``doc_id`` into at most
    ``NUM_SALTS`` subgroups, and the final aggregates are joined back only to the salts that occur.
    Rows of groups that fail ``having`` are dropped. Keys must not be null, and ``df`` is read twice.
    """
    salted = _with_salt(df, "doc_id")
    partial_aggs = salted.groupBy(*keys, "salt").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        )
    )
    group_aggs = partial_aggs.groupBy(*keys).agg(
        F.collect_list("salt").alias("salts"),
        *(
            agg_func(F.col(name)).alias(name)
            for name, (agg_func, _) in aggregations.items()
        ),
    )
    if having is not None:
        group_aggs = group_aggs.filter(having)
    salted_aggs = group_aggs.select(
        *keys, F.explode("salts").alias("salt"), *aggregations
    )
    return salted.join(salted_aggs, [*keys, "salt"]).drop("salt")


def skew_safe_left_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join to ``lookup``, which has one row per ``key``, without sending a hot key to one task.

    ``lookup`` is broadcast if its measured size is small. Otherwise ``spread_by`` salts the join.
    """
    lookup = checkpointed(lookup)
    if are_few(lookup):
        return df.join(F.broadcast(lookup), key, "left")
    salted = _with_salt(df, spread_by)
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], "left").drop("salt")


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))
