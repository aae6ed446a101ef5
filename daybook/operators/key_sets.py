"""Filter a large table by a key set of any size without shuffling the whole table.

Small key sets are broadcast. For larger ones, a fixed-size Bloom filter is broadcast instead, and
only the rows that pass it are shuffled. The false positive rate grows as the filter fills up, but
this never affects the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import are_few, checkpointed

_WORD, _BITS = "_word", "_bits"
_N_WORDS = 1 << 17


class KeySet:
    """A checkpointed set of distinct keys. ``hinted`` adds a join hint suited to its size."""

    def __init__(self, keys: DataFrame):
        self.keys = checkpointed(keys)
        self.are_few = are_few(self.keys)
        self.hinted = (
            F.broadcast(self.keys) if self.are_few else self.keys.hint("merge")
        )

    def found_in(self, df: DataFrame) -> "KeySet":
        """Restrict a large key set to the keys present in ``df``, shuffling only key columns."""
        if self.are_few:
            return self
        candidate_keys_df = self.candidates(df.select(self.keys.columns)).hint("merge")
        return KeySet(self.keys.join(candidate_keys_df, self.keys.columns, "left_semi"))

    def candidates(self, df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return the rows that match the keys, or their ``on`` columns, without shuffling ``df``.

        For a large key set, the result also includes all rows of any false positive keys.
        """
        keys = self.keys.select(*on or self.keys.columns)
        if self.are_few:
            return df.join(F.broadcast(keys), keys.columns, "left_semi").select(
                df.columns
            )
        return split_by_filter(df, keys)[0]

    def confirmed(self, df: DataFrame) -> DataFrame:
        """Remove false positives from the output of ``candidates``, or rows derived from it."""
        if self.are_few:
            return df
        return df.join(self.hinted, self.keys.columns).select(df.columns)


def split_by_filter(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches with a Bloom filter of ``keys``.

    Rows with the same key always end up in the same output.
    """
    keys = keys.select(*(F.col(c).cast(df.schema[c].dataType) for c in keys.columns))
    hash_sql = "xxhash64({})".format(
        ", ".join(f"`{column}`" for column in keys.columns)
    )
    word_index = F.expr(f"pmod({hash_sql}, {_N_WORDS})")
    bit_positions = (
        f"int(shiftright({hash_sql}, {shift}) & 63)" for shift in (32, 40, 48)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter_df = F.broadcast(
        keys.groupBy(word_index.alias(_WORD)).agg(F.bit_or(bitmask).alias(_BITS))
    )
    might_contain = (F.col(_WORD) == word_index) & (
        F.col(_BITS).bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom_filter_df, might_contain, "left_semi"), df.join(
        bloom_filter_df, might_contain, "left_anti"
    )


def deduplicate_with_counts(df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as the column ``name``.

    The ``key`` columns are shuffled for every row. Full rows are shuffled only if their key may be
    duplicated.
    """
    row_count = F.count("*").alias(name)
    duplicate_keys_df = checkpointed(
        df.groupBy(*key).agg(row_count).filter(F.col(name) > 1).select(*key)
    )
    candidates_df, unique_df = split_by_filter(df, duplicate_keys_df)
    deduplicated_df = candidates_df.groupBy(df.columns).agg(row_count)
    return unique_df.withColumn(name, F.lit(1).cast("long")).union(deduplicated_df)
