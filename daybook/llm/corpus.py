"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import broadcast_if_small

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Cap the size of Arrow batches sent to Python, since each task holds several off-heap copies.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null ``doc_id``, which cannot be reported."""
    return select_texts(docs).filter(F.col("doc_id").isNotNull())


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but only equivalent for pure ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def assign_fold(n_folds: int) -> Column:
    """Assign each document to a deterministic train/test fold by hashing its ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def exclude_documents(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected_docs`` on ``doc_id``, preserving all columns."""
    rejected_ids = broadcast_if_small(
        rejected_docs.select(F.col("doc_id").alias("rejected_id"))
    )
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["rejected_id"], "left_anti"
    )
