"""Draw a bounded, class-balanced sample of labelled documents for training a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.corpus import select_texts_with_id
from daybook.session import broadcast_if_small, checkpointed


def training_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[list[str], list]:
    """Return deduplicated texts and their labels, in a deterministic pseudo-random order.

    The sample is limited to ``max_documents`` and ``max_bytes``. ``labels`` has the columns
    ``doc_id`` and ``label``. Each label gets an equal share, and any share that a rare label cannot
    fill is redistributed to the others. Null labels are ignored. Texts are never truncated: one
    that exceeds the remaining byte budget is skipped.
    """
    labels = labels.select(F.col("doc_id").cast("long"), "label").dropna()
    label_counts_df = broadcast_if_small(labels.groupBy("label").count())
    # Spread each label's sort keys uniformly over [0, count), so labels are drawn equally often.
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53 * F.col("count")
    sampled_ids_df = (
        labels.join(label_counts_df, "label")
        .select("doc_id", "label", sort_key.alias("turn"))
        # Pre-filter so that only about 2 * max_documents rows per label reach the top-k task.
        .filter(F.col("turn") < 2 * max_documents)
        .orderBy("turn")
        .limit(max_documents)
    )
    candidates_df = checkpointed(
        select_texts_with_id(docs)
        .join(F.broadcast(sampled_ids_df), "doc_id")
        .groupBy("text", "label")
        .agg(F.min("turn").alias("turn"))
    )
    remaining_bytes, skipped_keys = max_bytes, []
    for sort_key, size in sorted(
        candidates_df.select("turn", F.octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            skipped_keys.append(sort_key)
    skipped_keys_array = F.from_json(F.lit(str(skipped_keys)), "array<double>")
    sample_df = candidates_df.filter(
        ~F.array_contains(skipped_keys_array, F.col("turn"))
    )
    sample = sample_df.toArrow().sort_by("turn")
    return sample["text"].to_pylist(), sample["label"].to_pylist()
