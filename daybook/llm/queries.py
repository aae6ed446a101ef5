"""Queries that run each corpus operator on a full table and replace large outputs with hashes.

Hashes make runs easy to compare. Every query takes a Spark session and the directory containing
the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import bpe, packing, token_records, toxicity
from daybook.llm.corpus import (
    assign_fold,
    select_texts_with_id,
    read_table,
    text_or_empty,
)
from daybook.llm.decontamination import find_contamination
from daybook.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from daybook.llm.filter_audit import audit_filters, compute_document_stats
from daybook.llm.html_extraction import extract_main_text
from daybook.llm.jaccard_join import find_near_duplicates
from daybook.llm.language_id import identify_languages, train_language_model
from daybook.llm.line_dedup import drop_duplicate_lines
from daybook.llm.periodic_runs import find_periodic_runs
from daybook.llm.sharding import assign_shards
from daybook.session import resolve_output_folder

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
# Matches words that the word tokenizer neither normalizes nor splits.
PLAIN_WORD_PATTERN = "[a-zß-öø-ÿ]+"


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word count in benchmark 10-grams, and the benchmark items matched."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing long lines shared by five or more documents."""
    return drop_duplicate_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and report which document is retained."""
    docs = read_table(spark, folder, "documents")
    hashes_df = select_texts_with_id(docs).select(
        "doc_id", F.sha2(remove_whitespace(F.col("text")), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(hashes_df, "doc_id")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of nearly equal byte size."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    )
    return assign_shards(docs, 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and span count. One third is held out from training."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(spark, folder)).select(
        "doc_id",
        (assign_fold(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates at a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), words=3, threshold=0.9
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents is held out from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = assign_fold(5) == 0
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, *, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual byte-level BPE vocabulary."""
    docs = read_table(spark, folder, "documents")
    return encode_and_decode(docs, tokenizer_folder).drop("token_ids")


def token_record_files(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as binary records, then read them back and summarize them."""
    output = resolve_output_folder(spark, output)
    token_records.write_token_records(
        read_table(spark, folder, "documents"),
        output,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_folder),
        end_id=1,
        word_by_word=True,
        plain_word=PLAIN_WORD_PATTERN,
    )
    return token_records.read_token_records(
        token_records.read_index(spark, output), output
    ).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what five common filters remove per source, at each step of every filter order."""
    stats_df = compute_document_stats(
        read_table(spark, folder, "documents"),
        source=F.col("source"),
        has_symbol=text_or_empty().rlike("[#$%&*|]"),
    )
    labels = read_table(spark, folder, "labels").groupBy("doc_id")
    labels = labels.agg(
        *(F.max(F.col(name) == 1).alias(name) for name in ("quality", "toxic"))
    )
    filters = {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_distinct_words") < 65 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 5 * F.col("n_chars"),
        "D": F.col("has_symbol"),
        "E": F.col("is_later_copy"),
    }
    audit_df = audit_filters(
        # Labels grow with the corpus, so force a sort-merge join instead of a broadcast.
        stats_df.join(labels.hint("merge"), "doc_id", "left"),
        filters,
        F.col("source"),
        losses={"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")},
    )
    return audit_df.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )


def packed_pieces(
    spark: SparkSession, folder: str, *, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document piece's position in packed sequences of up to 2,048 byte BPE tokens."""
    path = resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_folder)
    pieces = packing.tokenize_and_split(
        read_table(spark, folder, "documents"), path, end_id=0
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, longest run, and hashes of its runs and collapsed text.

    Ties for the longest run are broken by smallest start, then smallest period.
    """
    lengths = F.col("runs.length")
    longest = F.get(
        "runs", (F.array_position(lengths, F.array_max(lengths)) - 1).cast("int")
    )
    lines = F.transform(
        "runs", lambda run: F.format_string("%d,%d,%d\n", *_get_run_fields(run))
    )
    start, length, period = _get_run_fields(longest)
    return find_periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.call_function("div", 1000 * length, period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _get_run_fields(run: Column) -> tuple[Column, Column, Column]:
    return run["start"], run["length"], run["period"]


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels in ``folder``, excluding the held-out fold."""
    labels = read_table(spark, folder, "labels").filter(assign_fold(3) != 1)
    return toxicity.train_toxicity_model(read_table(spark, folder, "documents"), labels)


def encode_and_decode(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's ``token_ids``, token count, and hashes of ids and decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_folder))
    ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.encode(docs, ranks, with_decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
