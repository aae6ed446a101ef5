"""Near-duplicate detection by an exact Jaccard similarity join on word n-grams.

The join is a blocked sparse matrix product. If A is the incidence matrix of documents by n-grams,
A times its transpose holds all pairwise overlaps. Only the parts that can reach the threshold are
computed:

1. Documents with identical n-gram sets form a duplicate class and are reduced to one
   representative.
2. Columns are ordered from rare to frequent. Corpus-wide hashed counters identify the frequent
   ones, and a fraction of the rest is counted exactly and ordered first. Similar rows must overlap
   within short prefixes of this order (prefix filtering).
3. The prefixes are multiplied in column blocks, overlap counts are summed per pair, and pairs below
   the bound for their sizes are pruned. Each remaining pair is assigned to a candidate group
   (``family``), keyed by a pivot document that contains the column.
4. Heavy columns, those with many rows, are not expanded into pairs. The same bound is applied
   between each row and whole size bands, and rows that pass join the band's candidate group.
   Documents that share a template but little else are therefore never compared.
5. Each group's full rows are multiplied in tiles of two row blocks to verify the links. In a large
   group, every block is first multiplied with a single pivot block. More tiles are added only for
   rows left outside the largest component, so a large cluster of near duplicates takes linear work.
   Groups that would compute the same tiles are merged for this second pass.

Tiles receive n-gram hashes, are sized in bytes, and emit one edge per document, not every pair.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm import arrays, incidence
from daybook.llm.components import connected_components, label_components
from daybook.llm.corpus import select_texts_with_id, exclude_documents
from daybook.llm.groups import with_group_aggregates, skew_safe_left_join
from daybook.llm.incidence import JaccardSimilarity
from daybook.session import broadcast_if_small, checkpointed

_COUNTER_PARTITIONS = 1024
# Exact counting sends a whole column to one task, so skip columns whose counter exceeds twice the
# median by more than this.
_COUNTED_EXCESS = 128
# When sizing blocks, a long row counts as one row per _BYTES_PER_ROW bytes of hashes.
_BYTES_PER_ROW, _BYTES_PER_GRAM = 4096, 8
# Minimum ratio between the lower bounds of adjacent size bands.
_MIN_BAND_RATIO = 1.1


def find_near_duplicates(
    docs: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    rows_per_block: int = 1024,
    counter_bits: int = 22,
    counted_share: float | None = None,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A document's shingles are its
    distinct n-grams of ``words`` words, or a single shingle of all its words if it has fewer.
    Shingles are compared by 64-bit hash. Two documents are linked if their Jaccard similarity is at
    least ``threshold``, and ``component_id`` is the smallest id in the connected component. There
    are no false negatives.

    ``count_links`` adds each document's ``n_links``. This requires every tile, so its cost is
    quadratic in the size of the largest candidate group. The remaining options only affect
    performance. ``2 ** counter_bits`` hashed counters are used, and a ``counted_share`` fraction of
    the rare columns is counted exactly, by default twice what the prefixes need. Increase it, up to
    1, if most n-grams of a typical text also occur in other documents.

    Null texts and texts without words have no shingles and no links. Texts are never truncated.
    The result has one row per document: duplicate rows count once, rows with a null id are omitted,
    and empty input produces empty output.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("words must be positive, and threshold above 0 and at most 1.")
    similarity = JaccardSimilarity(words, Fraction(threshold).limit_denominator(10**6))
    texts = select_texts_with_id(docs)
    classes, counters = _build_classes_and_counters(texts, similarity, counter_bits)
    is_representative = F.col("doc_id") == F.col("representative")
    prefixes = _build_prefix_entries(
        exclude_documents(texts, classes.filter(~is_representative)),
        similarity,
        counters,
        min(counted_share or 2 * similarity.prefix_share, 1),
    )
    groups = _build_candidate_groups(prefixes, similarity)
    if count_links:
        groups = _merge_overlapping_groups(groups)
    members = _with_block_count(groups.join(classes, "doc_id"), rows_per_block)

    def compute_links(placed: DataFrame) -> DataFrame:
        placed = placed.select(
            "doc_id", "family", "class_size", "block", "first", "last"
        )
        return checkpointed(
            _tile_links(texts.join(broadcast_if_small(placed), "doc_id"), similarity)
        )

    links = compute_links(
        _assign_all_tiles(members) if count_links else _assign_pivot_tiles(members)
    )
    roots = connected_components(links.select("doc_id", "root"))
    if (
        not count_links
        and not (large_groups := members.filter(F.col("n_blocks") > 2)).isEmpty()
    ):
        if not (
            unresolved := _filter_unresolved_groups(_with_root(large_groups, roots))
        ).isEmpty():
            extra_links = compute_links(
                _assign_remaining_tiles(
                    _merge_groups_if_cheaper(unresolved), rows_per_block
                )
            )
            roots = connected_components(
                roots.union(extra_links.select("doc_id", "root"))
            )

    components = _with_root(classes.filter(is_representative), roots).select(
        "representative", F.col("root").alias("component_id")
    )
    if count_links:
        grouped_links = links.groupBy(F.col("doc_id").alias("representative"))
        components = components.join(
            grouped_links.agg(F.sum("n_links").alias("n_links")),
            "representative",
            "left",
        )
    return _propagate_to_duplicates(classes, components)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each near-duplicate component."""
    components = find_near_duplicates(docs, **options)
    return exclude_documents(
        docs, components.filter(F.col("doc_id") != F.col("component_id"))
    )


def _build_classes_and_counters(
    texts: DataFrame, similarity: JaccardSimilarity, counter_bits: int
) -> tuple[DataFrame, np.ndarray]:
    """Compute each document's duplicate class and the hashed column counters in a single scan."""
    fields = {
        "doc_id": "int64",
        "n_shingles": "int64",
        "part": "int32",
        "bytes": "binary",
    }
    schema = pa.schema(fields.items())

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << counter_bits, np.uint32)
        for batch in arrays.split_text_batches(batches, incidence.MAX_BATCH_BYTES):
            ngrams, offsets = similarity.rows(batch["text"])
            np.add.at(counters, ngrams & len(counters) - 1, np.uint32(1))
            digests = [
                xxhash.xxh3_128_digest(ngrams[start:end])
                for start, end in pairwise(offsets)
            ]
            null_parts = pa.nulls(len(batch), pa.int32())
            yield pa.record_batch(
                [batch["doc_id"], np.diff(offsets), null_parts, digests], schema
            )
        # One byte per counter per task is enough to distinguish rare columns from frequent ones.
        parts = (
            np.minimum(counters, 255).astype(np.uint8).reshape(_COUNTER_PARTITIONS, -1)
        )
        nonzero_parts = [
            {"part": i, "bytes": part.tobytes()}
            for i, part in enumerate(parts)
            if part.any()
        ]
        yield pa.RecordBatch.from_pylist(nonzero_parts, schema)

    scanned = checkpointed(
        texts.mapInArrow(
            scan_partition, "doc_id long, n_shingles long, part int, bytes binary"
        )
    )
    # Documents without shingles hash identically but must not be linked, so use unique digests.
    unique_digest = F.when(
        F.col("n_shingles") == 0, F.col("doc_id").cast("string").cast("binary")
    )
    doc_digests = scanned.filter(F.col("part").isNull()).groupBy("doc_id")
    doc_digests = doc_digests.agg(
        F.max("n_shingles").alias("n_shingles"), F.max("bytes").alias("digest")
    )
    classes = with_group_aggregates(
        doc_digests.withColumn("digest", F.coalesce(unique_digest, "digest")),
        ["digest"],
        representative=(F.min, F.col("doc_id")),
        class_size=(F.sum, F.lit(1)),
    )
    counters = scanned.filter(F.col("part").isNotNull()).select("part", "bytes")
    return checkpointed(classes.drop("digest")), _sum_counters(counters, counter_bits)


def _sum_counters(counters: DataFrame, counter_bits: int) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for part, counts in zip(
                batch["part"].to_pylist(), batch["bytes"].to_pylist()
            ):
                sums[part] = sums.get(part, np.uint32(0)) + np.frombuffer(
                    counts, np.uint8
                )
        if sums:
            totals = [total.tobytes() for total in sums.values()]
            yield pa.record_batch({"part": list(sums), "bytes": totals})

    frequencies = np.zeros(1 << counter_bits, np.uint32)
    summed = counters.repartition("part").mapInArrow(
        sum_partition, "part long, bytes binary"
    )
    for part, total in summed.collect():
        frequencies.reshape(_COUNTER_PARTITIONS, -1)[part] = np.frombuffer(
            total, np.uint32
        )
    return frequencies


def _build_prefix_entries(
    texts: DataFrame,
    similarity: JaccardSimilarity,
    counters: np.ndarray,
    counted_share: float,
) -> DataFrame:
    """Return all prefix entries, excluding columns known to have only one entry."""
    median, target_quantile = np.quantile(counters, [0.5, counted_share])
    max_counter_value = int(min(target_quantile + 1, 2 * median + _COUNTED_EXCESS))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, incidence.MAX_BATCH_BYTES):
            yield incidence.build_prefix_candidates(
                batch, similarity, counters, max_counter_value
            )

    is_counted = F.col("is_counted")
    # Only counted columns share a window partition. Their counters bound its size, avoiding skew.
    column_window = Window.partitionBy("column", F.when(~is_counted, F.col("doc_id")))
    doc_window = Window.partitionBy("doc_id", is_counted).orderBy(
        F.desc("frequency"), F.desc("column")
    )
    reverse_rank = F.when(is_counted, F.dense_rank().over(doc_window)).otherwise(0)
    schema = "column long, doc_id long, size int, position int, is_counted boolean"
    return checkpointed(
        texts.mapInArrow(scan_partition, schema)
        .withColumn("frequency", F.count("*").over(column_window))
        .filter(~is_counted | (F.col("frequency") > 1))
        .select(
            "column",
            "doc_id",
            "size",
            (F.col("position") - reverse_rank).alias("position"),
        )
        .filter(F.col("position") < similarity.prefix_end(F.col("size")))
    )


def _build_candidate_groups(
    prefixes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Assign documents to candidate groups (``family``) so that every similar pair shares a group.

    A column's pivot is the row in which it has the lowest position. Near duplicates tend to have
    the same pivot across their columns, so each document belongs to few groups. Overlapping groups
    are not merged here.
    """

    def compute_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in incidence.split_column_blocks(batches):
            yield from incidence.compute_prefix_products(block, similarity)

    shared_entries = with_group_aggregates(
        prefixes,
        ["column"],
        having=F.col("n_rows") > 1,
        n_rows=(F.sum, F.lit(1)),
        pivot=(F.min, F.struct("position", "doc_id")),
    )
    shared_entries = checkpointed(
        shared_entries.withColumn("pivot", F.col("pivot.doc_id"))
    )
    is_light = F.col("n_rows") <= incidence.MAX_LIGHT_COLUMN_ENTRIES
    light_members = (
        shared_entries.filter(is_light)
        .repartition("column")
        .sortWithinPartitions("column")
        .mapInArrow(compute_products, "left long, right long, needed long, pivot long")
        .groupBy("left", "right")
        .agg(
            (F.count("*") >= F.min("needed")).alias("is_possible"),
            F.min("pivot").alias("family"),
        )
        .filter("is_possible")
        .selectExpr(
            "explode(array(left, right)) AS doc_id", "family", "true AS is_host"
        )
    )
    light_counts = (
        shared_entries.filter(is_light)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_light"))
    )
    heavy_entries = shared_entries.filter(~is_light).join(
        light_counts.hint("merge"), "doc_id", "left"
    )
    memberships = light_members.union(
        _assign_size_bands(heavy_entries, similarity)
    ).groupBy("doc_id", "family")
    return checkpointed(memberships.agg(F.max("is_host").alias("is_host")))


def _assign_size_bands(entries: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return ``doc_id``, ``family`` and ``is_host`` for heavy-column entries that pass the bound.

    An entry's position determines its maximum partner size (``room``). The smaller row of a similar
    pair must allow a partner of its own size, and such a row is marked as a host in its own size
    band. Each row is exploded into every band that could contain a smaller partner. It is kept only
    if the band's smallest host is within its size limit, and its own size is within the highest
    limit among the band's hosts.
    """

    def size_to_band(size: Column) -> Column:
        return F.floor(
            F.log(size) / math.log(max(1 / similarity.threshold, _MIN_BAND_RATIO))
        )

    size = F.col("size")
    size_limit = F.col("room")
    band = F.col("band")
    max_partner_size = similarity.largest_partner(
        size, F.col("position"), F.zeroifnull("n_light")
    )
    min_size = similarity.smallest_partner(size)
    max_size = F.least(size, size_limit)
    is_host = (size_limit >= size) & (band == size_to_band(size))
    band_entries = with_group_aggregates(
        entries.select(
            "column", "doc_id", "size", "position", max_partner_size.alias("room")
        )
        .filter(min_size <= max_size)
        .withColumn(
            "band",
            F.explode(F.sequence(size_to_band(min_size), size_to_band(max_size))),
        ),
        ["column", "band"],
        having=F.col("pivot").isNotNull(),
        smallest_host=(F.min, F.when(is_host, size)),
        most_room=(F.max, F.when(is_host, size_limit)),
        pivot=(F.min, F.when(is_host, F.struct("position", "doc_id"))),
    )
    candidates = band_entries.filter(
        (F.col("smallest_host") <= max_size) & (size <= F.col("most_room"))
    )
    return candidates.select(
        "doc_id", F.col("pivot.doc_id").alias("family"), is_host.alias("is_host")
    )


def _merge_overlapping_groups(groups: DataFrame) -> DataFrame:
    """Merge candidate groups that share a member, so that no link is counted twice."""
    members = groups.select("doc_id", F.lit(True).alias("is_host")).distinct()
    roots = connected_components(groups.select("doc_id", "family"))
    return _with_root(members, roots).withColumnRenamed("root", "family")


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("root", F.coalesce("root", "doc_id"))


def _with_block_count(df: DataFrame, rows_per_block: int) -> DataFrame:
    load = F.ceil(F.col("n_shingles") * _BYTES_PER_GRAM / _BYTES_PER_ROW)
    members = with_group_aggregates(
        df.select("doc_id", "family", "is_host", "class_size", load.alias("load")),
        ["family"],
        having=F.col("n_members") > 1,
        n_members=(F.sum, F.lit(1)),
        family_load=(F.sum, F.col("load")),
    )
    n_blocks = F.ceil(F.col("family_load") / rows_per_block)
    return checkpointed(members.withColumn("n_blocks", n_blocks))


def _hash_to_block(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _with_block_range(
    members: DataFrame, block: Column, first: Column, last: Column
) -> DataFrame:
    """Add each row's ``block`` and the inclusive range of blocks to multiply it with."""
    return members.withColumn("block", block).withColumns(
        {"first": first, "last": last}
    )


def _assign_all_tiles(members: DataFrame) -> DataFrame:
    return _with_block_range(
        members, _hash_to_block("n_blocks"), F.lit(0), F.col("n_blocks") - 1
    )


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with block 0, which holds the pivot, the row most likely to link the rest."""
    block = F.when(F.col("doc_id") == F.col("family"), 0).otherwise(
        _hash_to_block("n_blocks")
    )
    last = F.when(F.col("block") == 0, F.col("n_blocks") - 1).otherwise(0)
    return _with_block_range(members, block, F.least(last, F.lit(1)), last)


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the members of candidate groups that still span more than one component."""
    members = members.select(
        "doc_id", "family", "is_host", "class_size", "load", "root"
    )
    groups = members.groupBy("family").agg(
        (F.min("root") < F.max("root")).alias("is_split")
    )
    joined = skew_safe_left_join(members, groups, "family", spread_by="doc_id")
    return checkpointed(joined.filter("is_split").drop("is_split"))


def _merge_groups_if_cheaper(members: DataFrame) -> DataFrame:
    """Merge candidate groups connected by shared members if that reduces the pairs to compare.

    Documents without rare n-grams share many groups and would be compared in each of them. Groups
    that barely overlap stay separate, since merging them would pair rows that cannot match.
    """
    group_components = connected_components(members.select("doc_id", "family")).toDF(
        "doc_id", "union"
    )
    unmerged = members.join(group_components, "doc_id", "left")
    unmerged = unmerged.withColumn("union", F.coalesce("union", "doc_id"))
    merged = unmerged.groupBy(unmerged.drop("family", "is_host").columns).agg(
        F.max("union").alias("family"), F.max("is_host").alias("is_host")
    )
    alternatives = checkpointed(
        unmerged.selectExpr("*", "false AS is_united").unionByName(
            merged.selectExpr("*", "true AS is_united")
        )
    )

    def estimate_host_pairs(load: Column, host_load: Column) -> Column:
        return host_load * (load - host_load / 2)

    total_pairs = estimate_host_pairs(F.col("load"), F.col("hosts"))
    resolved_pairs = estimate_host_pairs(F.col("largest.load"), F.col("largest.hosts"))
    costs = _compute_group_loads(alternatives, "union", "is_united", "family").groupBy(
        "union", "is_united"
    )
    choices = costs.agg(F.sum(total_pairs - resolved_pairs).alias("cost")).groupBy(
        "union"
    )
    choices = choices.agg(
        F.min(F.struct("cost", "is_united"))["is_united"].alias("chosen")
    )
    joined = skew_safe_left_join(alternatives, choices, "union", spread_by="doc_id")
    return joined.filter(F.col("is_united") == F.col("chosen")).select(members.columns)


def _compute_group_loads(members: DataFrame, *keys: str) -> DataFrame:
    """Sum ``load`` and host load (``hosts``) for each group and for its ``largest`` component."""
    host_load = F.sum(F.when(F.col("is_host"), F.col("load")).otherwise(0)).alias(
        "hosts"
    )
    components = members.groupBy(*keys, "root").agg(
        F.sum("load").alias("load"), host_load
    )
    return components.groupBy(*keys).agg(
        F.sum("load").alias("load"),
        F.sum("hosts").alias("hosts"),
        F.max(F.struct("load", "root", "hosts")).alias("largest"),
    )


def _assign_remaining_tiles(members: DataFrame, rows_per_block: int) -> DataFrame:
    """Assign tiles for unresolved pairs: those with a host and a row outside the largest component.

    A group's blocks are laid out in four segments: outer non-hosts, outer hosts, inner hosts and
    inner non-hosts, where inner means inside the largest component. With this order, each segment
    is compared with one contiguous range of blocks.
    """
    largest = F.col("largest")
    outer_load = F.col("load") - largest["load"]
    outer_hosts = F.col("hosts") - largest["hosts"]
    segment_loads = [
        outer_load - outer_hosts,
        outer_hosts,
        largest["hosts"],
        largest["load"] - largest["hosts"],
    ]
    starts = accumulate(
        (F.ceil(load / rows_per_block) for load in segment_loads), initial=F.lit(0)
    )
    layouts = _compute_group_loads(members, "family").select(
        "family", F.array(*starts).alias("starts"), largest["root"].alias("largest")
    )

    def get_segment_start(target_segments: list[int]) -> Column:
        is_inner = F.col("root") == F.col("largest")
        row_segment = 2 * is_inner.cast("int") + (F.col("is_host") != is_inner).cast(
            "int"
        )
        return F.col("starts")[F.lit(target_segments)[row_segment]]

    segment_start = get_segment_start([0, 1, 2, 3])
    return _with_block_range(
        skew_safe_left_join(members, layouts, "family", spread_by="doc_id"),
        segment_start + _hash_to_block(get_segment_start([1, 2, 3, 4]) - segment_start),
        get_segment_start([1, 0, 0, 1]),
        get_segment_start([3, 4, 2, 2]) - 1,
    ).filter(F.col("first") <= F.col("last"))


def _tile_links(placed: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return the tile-local component ``root`` and ``n_links`` for each linked row of each tile."""

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, incidence.MAX_BATCH_BYTES):
            ngrams = arrays.list_array(*similarity.rows(batch["text"]))
            yield batch.drop_columns("text").append_column("grams", ngrams)

    def multiply_tile(tile: pa.Table) -> pa.Table:
        doc_ids, indices = np.unique(tile["doc_id"].to_numpy(), return_index=True)
        blocks, class_sizes = (
            tile[name].to_numpy()[indices] for name in ("block", "class_size")
        )
        left, right = incidence.find_similar_pairs(
            tile["grams"].take(indices).combine_chunks(), similarity
        )
        roots = doc_ids[label_components(len(doc_ids), left, right)]
        is_linked = np.zeros(len(doc_ids), bool)
        is_linked[left] = is_linked[right] = True
        if tile["low"][0] != tile["high"][0]:
            # Links within a block are counted in that block's diagonal tile.
            is_cross_block = blocks[left] != blocks[right]
            left = left[is_cross_block]
            right = right[is_cross_block]
        n_links = np.bincount(left, class_sizes[right], len(doc_ids))
        n_links += np.bincount(right, class_sizes[left], len(doc_ids))
        result = pa.table(
            {"doc_id": doc_ids, "root": roots, "n_links": n_links.astype(np.int64)}
        )
        return result.filter(is_linked)

    fields = [f"{name} {dtype}" for name, dtype in placed.drop("text").dtypes]
    hashed_docs = placed.mapInArrow(
        hash_ngrams, ", ".join([*fields, "grams array<long>"])
    )
    tiles = hashed_docs.withColumn(
        "partner", F.explode(F.sequence("first", "last"))
    ).select(
        "family",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        *("block", "doc_id", "class_size", "grams"),
    )
    schema = "doc_id long, root long, n_links long"
    return tiles.groupBy("family", "low", "high").applyInArrow(multiply_tile, schema)


def _propagate_to_duplicates(classes: DataFrame, found: DataFrame) -> DataFrame:
    """Copy each representative's results in ``found`` to every document in its duplicate class."""
    result_columns = [name for name in found.columns if name != "representative"]
    results = found.select(
        F.col("representative").alias("doc_id"),
        F.struct(*result_columns).alias("found"),
    )
    propagated = with_group_aggregates(
        classes.join(results, "doc_id", "left"),
        ["representative"],
        **{name: (F.max, F.col(f"found.{name}")) for name in result_columns},
    )
    if "n_links" in result_columns:
        propagated = propagated.withColumn(
            "n_links", F.zeroifnull("n_links") + F.col("class_size") - 1
        )
    return propagated.select("doc_id", "n_shingles", *result_columns)
