"""Small synthetic corpora for the tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "...",
    "42",
    "x",
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ straße",
    "é ́e    wide\x1c\x85 \x00nul",
    "医学生 🩺🩺 it's  I'LL <|endoftext|>",
    "a" * 30_001,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "hash salt size shard slot key row run score spans words lines name level position count "
    "label root family rejected_id decoded host nodes start length lane offset sequence_id found "
    "digest first carried part mask layout file"
).split()


def random_text(rng: Random, n_words: int, letters: str = "abcdefghiklmnoprstu") -> str:
    words = ("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words))
    return " ".join(words)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with a few partitions and extra columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    extra_columns = [name for name in CLASHING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def with_edge_case_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows plus two copies of the last one: an exact duplicate and one with a null ID."""
    rows = list(rows)
    return [*rows, rows[-1], (None, *rows[-1][1:])]


def collect_by_id(df: DataFrame) -> dict:
    """Map each ID (first column) to the other values, asserting that rows sharing an ID match."""
    values_by_id = {}
    for row in df.collect():
        assert values_by_id.setdefault(row[0], tuple(row[1:])) == tuple(row[1:])
    return values_by_id


def largest_group_share(df: DataFrame, *keys: str) -> float:
    """Return the fraction of rows in the largest group."""
    return df.groupBy(*keys).count().agg(F.max("count") / F.sum("count")).first()[0]
