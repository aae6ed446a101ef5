"""Remove boilerplate lines shared by many documents, such as licences, menus and signatures.

Lines are counted by 256-bit digest, so finding duplicates shuffles only digests and line positions.
A single join then attaches the positions to drop to each text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.corpus import (
    WHITE_SPACE,
    select_texts_with_id,
    lower_ascii,
    select_texts,
)
from daybook.llm.groups import with_group_aggregates
from daybook.session import checkpointed


def drop_duplicate_lines(
    docs: DataFrame, *, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Deduplicate lines across documents.

    Returns each row's ``doc_id``, remaining ``text``, original ``n_lines`` and ``n_dropped``.

    Text is split on line feeds, and lines are compared after trimming whitespace and lowercasing
    A-Z. A line of at least ``min_length`` characters that occurs in at least ``min_documents``
    documents is kept only in the document with the largest id. All other lines are unchanged.

    A null or empty text counts as one empty line, and a text with all lines dropped becomes empty.
    A document counts once per line, even if the line or the whole row is repeated, and duplicate
    rows are preserved in the output. Rows with a null id are not counted and keep all their lines.
    Texts may have any length, and empty input produces empty output.
    """
    duplicate_positions = _find_duplicate_line_positions(
        docs, min_documents, min_length
    )
    joined = (
        select_texts(docs)
        .join(duplicate_positions, "doc_id", "left")
        .select(
            "doc_id",
            F.split("text", "\n").alias("lines"),
            F.coalesce("dropped", F.array()).alias("dropped"),
        )
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    retained_lines = F.transform(
        retained_positions, lambda position: F.get("lines", position)
    )
    return joined.select(
        "doc_id",
        F.array_join(retained_lines, "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )


def _find_duplicate_line_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    lines = select_texts_with_id(docs).select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    line_occurrences = (
        lines.filter(F.length(trimmed) >= min_length)
        .groupBy("doc_id", F.unhex(F.sha2(lower_ascii(trimmed), 256)).alias("digest"))
        .agg(F.collect_set("position").alias("positions"))
    )
    duplicate_lines = with_group_aggregates(
        checkpointed(line_occurrences),
        ["digest"],
        having=F.col("n_documents") >= min_documents,
        n_documents=(F.sum, F.lit(1)),
        keeper=(F.max, F.col("doc_id")),
    )
    return (
        duplicate_lines.filter(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("positions")).alias("dropped"))
    )
