"""Exact deduplication using deterministic naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer
content ID (the ``name`` column). Adjacent IDs are paired and assigned new IDs in the same way,
level by level, until each document has a single ID: its signature. IDs come from comparing content,
and hashes are only used for partitioning. Two documents therefore share a signature if and only if
their texts are equal, and no shuffled row is larger than a block, regardless of text length.

An ID that occurs only once in the corpus already identifies its document uniquely, so the document
uses it as its signature and skips the remaining levels.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.corpus import WHITE_SPACE, select_texts_with_id, exclude_documents
from daybook.llm.groups import NUM_SALTS, with_group_aggregates
from daybook.session import broadcast_if_small, checkpointed

_BUCKETS = 1 << 30
# Each substring call may reread the whole value, so first split into chunks of this many blocks.
_BLOCKS_PER_CHUNK = 128
# Content with at least this many copies is a hot key and gets salted. If there are too many hot
# keys to broadcast, each unsalted one accounts for less than 1 / _MAX_SPREAD_CONTENTS of the rows.
_COPIES_TO_SPREAD = 128
_MAX_SPREAD_CONTENTS = 100_000


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing all ASCII whitespace."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def find_exact_duplicates(docs: DataFrame, *, block_bytes: int = 4096) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    Texts are duplicates if they are equal after removing ASCII whitespace. Each group keeps the
    document with the most characters, breaking ties by smallest ID.

    Null text is treated as empty, so null, empty and blank texts form one group. Rows with the same
    ID are assumed to be repeats and count once. Rows with a null ID are omitted. Text is never
    truncated, and empty input produces an empty result.
    """
    grouped = with_group_aggregates(
        compute_document_signatures(docs, block_bytes=block_bytes),
        ["level", "name"],
        group_size=(F.sum, F.lit(1)),
        keeper=(F.min, F.struct((-F.col("length")).alias("shortness"), "doc_id")),
    )
    keep_id = F.col("keeper.doc_id")
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return one row per document kept by ``find_exact_duplicates``, plus rows with a null ID."""
    retained = exclude_documents(
        docs, find_exact_duplicates(docs, **options).filter(~F.col("kept"))
    )
    id_counts = docs.groupBy("doc_id").agg(F.count("doc_id").alias("n_rows"))
    duplicate_ids = broadcast_if_small(id_counts.filter(F.col("n_rows") > 1))
    if duplicate_ids.isEmpty():
        return retained
    deduplicated = retained.join(duplicate_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return exclude_documents(retained, duplicate_ids).unionByName(deduplicated)


def compute_document_signatures(
    docs: DataFrame, *, block_bytes: int = 4096
) -> DataFrame:
    """Return each ``doc_id`` with its text ``length`` and its (``level``, ``name``) signature."""
    blocks = _blocks(docs, block_bytes)
    signatures = []
    for level in count():
        paired = checkpointed(_pair_adjacent_ids(_assign_content_ids(blocks)))
        signature_id = F.col("identity")
        resolved = paired.filter(signature_id.isNotNull()).withColumn(
            "level", F.lit(level)
        )
        signatures.append(
            resolved.select("doc_id", "length", "level", signature_id.alias("name"))
        )
        blocks = paired.filter(signature_id.isNull())
        if blocks.isEmpty():
            return reduce(DataFrame.union, signatures)


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into blocks with ``content``, ``position`` and the document's ``last`` position."""

    def last_chunk_index(width: int) -> Column:
        return (F.greatest(F.length("content") - 1, F.lit(0)) / width).cast("int")

    chunks = select_texts_with_id(docs).select(
        "doc_id",
        F.length("text").alias("length"),
        F.lit(0).alias("position"),
        remove_whitespace(F.col("text")).cast("binary").alias("content"),
    )
    chunks = chunks.withColumn("last", last_chunk_index(block_bytes))
    for n_blocks in (_BLOCKS_PER_CHUNK, 1):
        index, width = F.col("number"), n_blocks * block_bytes
        indices = F.explode_outer(F.sequence(F.lit(0), last_chunk_index(width)))
        chunk_columns = {
            "position": F.col("position") + index * n_blocks,
            "content": F.substring("content", index * width + 1, width),
        }
        chunks = (
            chunks.withColumn("number", indices)
            .withColumns(chunk_columns)
            .drop("number")
        )
    return chunks


def _pair_adjacent_ids(content_ids: DataFrame) -> DataFrame:
    """Pair adjacent content IDs into the next level's blocks, padding an unpaired ID with -1.

    A document whose signature is resolved instead yields a single row with ``identity`` set.
    """

    def id_at_parity(parity: int) -> Column:
        return F.max(
            F.when(F.col("position") % 2 == parity, F.col("name")).otherwise(-1)
        )

    candidate_id = F.when(F.col("is_alone") | (F.col("last") == 0), F.col("name"))
    pair_position = F.when(
        F.col("identity").isNull(), F.shiftright("position", 1)
    ).alias("position")
    return (
        content_ids.withColumn(
            "identity", F.min(candidate_id).over(Window.partitionBy("doc_id"))
        )
        .groupBy("doc_id", "identity", pair_position)
        .agg(
            F.max("length").alias("length"),
            F.shiftright(F.max("last"), 1).alias("last"),
            F.struct(
                id_at_parity(0).alias("left"), id_at_parity(1).alias("right")
            ).alias("content"),
        )
    )


def _assign_content_ids(blocks: DataFrame) -> DataFrame:
    """Replace ``content`` with an ID (``name``) built from its bucket and its rank in that bucket.

    Salted content gets one ID per bucket, and the smallest is used as its canonical ID.
    ``is_alone`` flags content that is known to occur only once.
    """
    bucket_window = Window.partitionBy("bucket").orderBy("content")
    is_salted = F.col("bucket") >= _BUCKETS
    is_first = F.row_number().over(bucket_window) == F.rank().over(bucket_window)
    is_last = ~F.lead("content").over(bucket_window).eqNullSafe(F.col("content"))
    passthrough_columns = ["doc_id", "length", "last", "position"]
    ranked = checkpointed(
        _with_bucket(blocks).select(
            *passthrough_columns,
            (is_first & is_last & ~is_salted).alias("is_alone"),
            (F.shiftleft("bucket", 32) + F.dense_rank().over(bucket_window)).alias(
                "name"
            ),
            F.when(is_salted & is_first, F.col("content")).alias("content"),
        )
    )
    canonical_ids = ranked.filter(F.col("content").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("content")).alias("smallest")
    )
    return ranked.join(broadcast_if_small(canonical_ids), "name", "left").select(
        *passthrough_columns, "is_alone", F.coalesce("smallest", "name").alias("name")
    )


def _with_bucket(blocks: DataFrame) -> DataFrame:
    """Bucket rows by content hash, salting hot keys across reserved buckets to avoid skew."""
    hashed = blocks.withColumn("hash", F.xxhash64("content"))
    hot_keys = (
        hashed.groupBy("hash")
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") >= _COPIES_TO_SPREAD)
        .orderBy(F.desc("copies"), "hash")
        .limit(_MAX_SPREAD_CONTENTS)
    )
    salted_bucket = _BUCKETS + F.pmod(
        F.xxhash64("doc_id", "position"), F.lit(NUM_SALTS)
    )
    bucket = F.when(
        F.col("copies").isNull(), F.pmod("hash", F.lit(_BUCKETS))
    ).otherwise(salted_bucket)
    return hashed.join(F.broadcast(hot_keys), "hash", "left").withColumn(
        "bucket", bucket
    )
