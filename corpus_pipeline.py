"""Pipeline that turns raw documents into token ids for language model training.

Every stage takes a session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last return documents with
every column preserved and the text unmodified.

Every stage treats null text as empty, never truncates text, and returns empty output for empty
input. Null, empty and blank texts are deduplicated to a single row, as are repeated rows. Rows
with a null id only go through the toxicity filter and encoding.
"""

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.corpus import SMALL_BATCH_CONF, read_table
from daybook.llm.decontamination import drop_contaminated
from daybook.llm.exact_dedup import drop_exact_duplicates
from daybook.llm.jaccard_join import drop_near_duplicates
from daybook.llm.queries import encode_and_decode, toxicity_model
from daybook.llm.toxicity import drop_toxic
from daybook.session import default_settings, resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    _limit_arrow_batch_size(spark)
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    with default_settings(spark, SMALL_BATCH_CONF):
        return drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level token ids and a digest of the decoded bytes."""
    _limit_arrow_batch_size(spark)
    return encode_and_decode(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage is materialized as Parquet under ``output`` and read back by the next, so losing an
    executor never recomputes an earlier stage. ``output`` defaults to a new subdirectory of the
    shared directory. The session config is left unchanged.
    """
    output = resolve_output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    with default_settings(spark, SMALL_BATCH_CONF):
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
            docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless ``run`` or the session has already set a limit.

    A stage called on its own cannot restore the config afterwards, because its result is lazy and
    is only evaluated when the caller writes it.
    """
    for key, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
