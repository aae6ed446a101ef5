"""Detect benchmark contamination in training documents and remove the affected spans or documents.

The benchmark's word windows (n-grams) are broadcast and joined to every document window by hash.
Each match is then verified against the words themselves to rule out hash collisions. The corpus is
never shuffled; only the hits and one row per document are.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.corpus import (
    select_texts_with_id,
    lower_ascii,
    text_or_empty,
    exclude_documents,
)
from daybook.session import checkpointed

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BYTES_PER_ELEMENT = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. A document word is a hit if it falls in a
    matching window. ``spans`` holds the runs of hits as zero-based, end-exclusive word offsets, and
    ``item_ids`` holds the matched item IDs as sorted strings. If the windows exceed
    ``max_broadcast_bytes``, they are split across multiple scans of the corpus.

    Null or empty text has no words in either table. Items with a null ID produce hits but are not
    listed. Duplicate rows count once, and documents with a null ID are omitted. Text is never
    truncated. An empty benchmark produces no hits, and an empty corpus produces no rows.
    """
    benchmark_windows = checkpointed(_build_benchmark_windows(benchmark, window_words))
    strings = F.concat("item_words", "item_ids")
    row_bytes = (
        F.octet_length(F.array_join(strings, "")) + F.size(strings) * _BYTES_PER_ELEMENT
    )
    total_bytes, lengths = benchmark_windows.agg(
        F.sum(row_bytes), F.collect_set(F.size("item_words"))
    ).first()
    n_scans = math.ceil((total_bytes or 1) / max_broadcast_bytes)

    doc_windows = _build_document_windows(docs, sorted(lengths) or [window_words])
    hits = [
        _match_windows(
            doc_windows,
            benchmark_windows.filter(F.pmod("hash", F.lit(n_scans)) == scan),
        )
        for scan in range(n_scans)
    ]
    # Checkpoint multiple scans sequentially so that only one broadcast is in use at a time.
    return _aggregate_hits_by_document(
        reduce(DataFrame.union, map(checkpointed, hits) if n_scans > 1 else hits)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_contamination`` reports no hits."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, **options).filter("n_hit > 0")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return ``doc_id`` and ``text`` with matched words and their trailing separators removed."""
    contaminated = find_contamination(docs, benchmark, **options).filter("n_hit > 0")
    words = F.regexp_extract_all("text", F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    annotated = select_texts_with_id(docs).join(
        contaminated.select("doc_id", "spans"), "doc_id", "left"
    )
    annotated = annotated.withColumn("words", F.when(F.col("spans").isNotNull(), words))
    clean_segments = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.size("words")),
        lambda start, end: F.array_join(F.slice("words", start + 1, end - start), ""),
    )
    clean_text = F.concat(
        F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0),
        F.array_join(clean_segments, ""),
    )
    return annotated.select("doc_id", F.coalesce(clean_text, "text").alias("text"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(text), F.lit(f"[^{_SEPARATORS}]+"), 0)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), _words(text_or_empty()).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        items.withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", F.col("start"), window_words).alias("item_words"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("hash", F.xxhash64("item_words"))
    )


def _build_document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Explode documents into windows of the given lengths, always emitting one at offset 0."""
    tokenized = select_texts_with_id(docs).select(
        "doc_id", _words(F.col("text")).alias("words")
    )
    last_start = F.greatest(F.size("words") - F.col("length"), F.lit(0))
    return (
        tokenized.withColumn("length", F.explode(F.lit(lengths)))
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .select(
            "doc_id",
            "start",
            F.size("words").alias("n_words"),
            F.slice("words", F.col("start") + 1, F.col("length")).alias("window"),
        )
        .withColumn("hash", F.xxhash64("window"))
    )


def _match_windows(doc_windows: DataFrame, benchmark_windows: DataFrame) -> DataFrame:
    """Return verified matches, plus each document's first window so clean documents appear too."""
    is_hit = F.col("window") == F.col("item_words")
    word_offsets = F.sequence("start", F.col("start") + F.size("window") - 1)
    return (
        doc_windows.join(F.broadcast(benchmark_windows), "hash", "left")
        .filter(is_hit | (F.col("start") == 0))
        .select(
            "doc_id",
            "n_words",
            F.when(is_hit, word_offsets).alias("hit"),
            F.when(is_hit, F.col("item_ids")).alias("item_ids"),
        )
    )


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    def union_arrays(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(
            name
        )

    aggregated = hits.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        union_arrays("hit"),
        union_arrays("item_ids"),
    )
    next_offsets = F.transform("hit", lambda offset: offset + 1)
    spans = F.zip_with(
        F.array_except("hit", next_offsets),
        F.array_except(next_offsets, "hit"),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    n_hit = F.size("hit").cast("long")
    return aggregated.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", spans.alias("spans")
    )
