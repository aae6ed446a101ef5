"""Helper expressions for keys and attribute values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.sources.schemas import ATTRIBUTES

# Sentinel values that some clients write instead of null, keyed by attribute.
PLACEHOLDERS = {
    name: "" if dtype == "string" else -1 for name, dtype in ATTRIBUTES.items()
}


def user_guid(region: Column | str = "region", user_id: str = "user_id") -> Column:
    """Build the globally unique key ``<region>_<user_id>``. Null if either part is null."""
    return F.concat(region, F.lit("_"), F.col(user_id).cast("string"))


def to_sort_keys(keys: Sequence[str]) -> list[str]:
    """Reverse a coarse-to-fine key, such as region and user id, to sort by the finest column first.

    Spark resolves most comparisons on the first sort column alone, but only if its values differ.
    """
    return list(reversed(keys))


def null_if_placeholder(attribute: str) -> Column:
    """Return the attribute's value, with its placeholder replaced by null."""
    return F.when(F.col(attribute) != PLACEHOLDERS[attribute], F.col(attribute))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def div(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating towards zero. Exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def clamp(value: Column, low: int, high: int) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def first_match(cases: list[tuple[Column, object]], default: object = None) -> Column:
    """Build a ``CASE WHEN`` from ``(condition, value)`` pairs, evaluated in order."""
    case_expr = F.when(*cases[0])
    for case in cases[1:]:
        case_expr = case_expr.when(*case)
    return case_expr.otherwise(default)
