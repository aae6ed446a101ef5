"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

Each host's pages are merged into one tree whose nodes are positions in the page structure.
Boilerplate that a site repeats at a node has low entropy, while page-specific content has high
entropy. Entropy is computed for each node's presentation (its child types) and content (its text
blocks) over the pages that contain the node. Each page is then pruned of branches whose importance
is low relative to its main text.

Pages with the same set of nodes share a layout. The same node can hold articles in one layout and
a masthead in another, so a layout with enough pages is treated as a separate section and scored on
those pages alone.

Entropy cannot distinguish reader comments or rotating ads from an article, and is undefined for a
single-page host, so links and aside tags also count as unimportant. Class names are only a prior,
which the computed importance can override. A caption such as "3 comments" or "Advertisement" marks
its container as boilerplate only if the site is found to repeat it.

Building the trees shuffles only hashes, which are pre-aggregated before the shuffle. A full tree is
never collected; each layout looks up only its own nodes. Regardless of the number of layouts, each
page is parsed twice: once for scoring and once for pruning.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.llm import arrays
from daybook.llm.corpus import text_or_empty
from daybook.llm.groups import NUM_SALTS, skew_safe_left_join
from daybook.llm.page_pruning import Importance, compute_main_text_mask
from daybook.llm.page_tree import Element, PageTree
from daybook.session import are_few, checkpointed

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_SLAB_BYTES, _SLAB_ELEMENTS = 1 << 20, 50_000
_LEVELS = ("site", "section")
_PAGE_TREE_SCHEMA = """layout long,
    elements array<struct<
        parent: int, node: long, tag: string, prior: double, in_article: boolean,
        chars: int, link_chars: int, is_caption: boolean
    >>,
    blocks array<struct<element: int, text: string>>"""


def extract_main_text(
    pages: DataFrame,
    *,
    trust_markup: bool = True,
    min_pages: int = 3,
    section_pages: int = 8,
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in
    document order. If ``trust_markup`` is false, tags and class names that signal boilerplate are
    ignored. Nodes on fewer than ``min_pages`` pages are not scored and are treated as important. A
    layout needs at least ``section_pages`` pages to be treated as a section.

    Null or empty HTML produces empty text. There is no limit on page length or depth. Pages without
    a host have no site statistics. Ties between main text candidates go to the first. Every row is
    returned, including duplicates and rows with a null ID, and duplicate pages never lose their
    main text. Empty input produces an empty result.
    """
    nodes, layout_salts = _aggregate_nodes_and_salts(pages)
    site_stats = nodes.where(F.isnull("layout")).select(
        "node", _node_importance(min_pages).alias("site")
    )
    section_stats = nodes.where(F.isnotnull("layout")).select(
        "node",
        "layout",
        _node_importance(max(section_pages, min_pages)).alias("section"),
    )
    layout_stats = (
        skew_safe_left_join(
            section_stats, site_stats.dropna(), "node", spread_by="layout"
        )
        .where(F.isnotnull("site"))
        .groupBy("layout")
        .agg(*(F.collect_list(level).alias(level) for level in _LEVELS))
    )
    trees = _join_layout_stats(
        _build_page_trees(pages), checkpointed(layout_stats), layout_salts
    )
    main_blocks = F.filter("blocks", lambda block: F.col("kept")[block["element"]])
    return trees.withColumn("kept", _main_text_mask(trust_markup)).select(
        "page_id", "url", F.array_join(main_blocks["text"], " ").alias("text")
    )


def build_site_style_trees(pages: DataFrame, *, min_pages: int = 3) -> DataFrame:
    """Return each ``host``'s nodes with ``n_styles`` and ``content`` and ``presentation`` importance.

    Importance is 1 if the node differs on every page that contains it, and 0 if it is identical on
    all of them. Pages without the node are ignored. Nodes on fewer than ``min_pages`` are omitted.
    """
    nodes, _ = _aggregate_nodes_and_salts(pages)
    site_nodes = nodes.where(F.isnull("layout"))
    scored = site_nodes.select(
        "host", _node_importance(min_pages).alias("own")
    ).dropna()
    return scored.select(
        "host", "own.node", "own.n_styles", "own.content", "own.presentation"
    )


def _aggregate_nodes_and_salts(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate node statistics per ``layout``, and per site in rows with a null layout.

    The same scan also returns the distinct ``salt`` values among each layout's pages.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, _SLAB_BYTES):
            counts = Counter()
            for (host, page), salt in zip(
                _parse_pages(batch), batch["salt"].to_pylist()
            ):
                layout = _hash_layout(page)
                counts.update(
                    (host, layout, None, *feature)
                    for feature in _extract_features(page)
                )
                counts[host, layout, salt, None, None, None] += 1
            yield pa.record_batch([*zip(*counts), list(counts.values())], schema.names)

    schema = StructType.fromDDL(
        "host string, layout long, salt long, node long, is_style boolean, feature long, "
        "n_pages long"
    )
    n_pages = F.col("n_pages")
    is_style = F.col("is_style")

    def mean_log_pages(condition: Column) -> Column:
        return F.sum(F.when(condition, n_pages * F.log(n_pages))) / F.sum(
            F.when(condition, n_pages)
        )

    aggregated = checkpointed(
        _with_host(pages)
        .where(F.col("host") != "")
        .select("host", "text", _page_salt().alias("salt"))
        .mapInArrow(count_features, schema)
        .withColumn("layout", F.explode(F.array("layout", F.lit(None))))
        .dropna("all", subset=["layout", "node"])
        .groupBy("host", "layout", "salt", "node", "is_style", "feature")
        .agg(F.sum(n_pages).alias("n_pages"))
        .groupBy("host", "layout", "salt", "node")
        .agg(
            F.sum(F.when(is_style, n_pages)).alias("n_pages"),
            F.count_if(is_style).alias("n_styles"),
            mean_log_pages(is_style).alias("presentation"),
            mean_log_pages(~is_style).alias("content"),
        )
    )
    return (
        aggregated.where(F.isnull("salt")).drop("salt"),
        aggregated.select("layout", "salt").dropna(),
    )


def _page_salt() -> Column:
    return F.pmod(F.xxhash64("page_id", "url"), F.lit(NUM_SALTS))


def _join_layout_stats(
    trees: DataFrame, layout_stats: DataFrame, layout_salts: DataFrame
) -> DataFrame:
    """Join layout statistics to each page, by broadcast if small and by salted join otherwise."""
    if are_few(layout_stats):
        return trees.join(F.broadcast(layout_stats), "layout", "left")
    salted_stats = layout_salts.join(layout_stats.hint("merge"), "layout").hint("merge")
    return trees.withColumn("salt", _page_salt()).join(
        salted_stats, ["layout", "salt"], "left"
    )


def _node_importance(min_pages: int) -> Column:
    """Return a struct of the node and its ``Importance``, or null if it is on too few pages."""
    # A feature on k of a node's m pages has normalized entropy log(k) / log(m) over those pages.
    importances = [
        (1 - F.zeroifnull(name) / F.log("n_pages")).alias(name)
        for name in ("content", "presentation")
    ]
    return F.when(
        F.col("n_pages") >= max(min_pages, 2),
        F.struct("node", *importances, "n_styles"),
    )


def _build_page_trees(pages: DataFrame) -> DataFrame:
    """Parse each page into its ``layout``, ``elements`` and text ``blocks``."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, _SLAB_BYTES):
            trees = (
                (_hash_layout(page), page.elements, page.blocks)
                for _, page in _parse_pages(batch)
            )
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*trees), arrow_fields)
            ]
            yield pa.record_batch(
                [batch["page_id"], batch["url"], *columns], schema.names
            )

    pages_with_host = _with_host(pages)
    tree_schema = StructType.fromDDL(_PAGE_TREE_SCHEMA)
    schema = StructType([*pages_with_host.schema[:2], *tree_schema])
    arrow_fields = to_arrow_schema(tree_schema)
    return pages_with_host.mapInArrow(parse_batches, schema)


def _main_text_mask(trust_markup: bool) -> Column:
    """Flag the ``elements`` holding main text, using node statistics. No text is sent to Python."""

    @F.arrow_udf("array<boolean>")
    def compute_masks(
        columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        batches = (
            pa.record_batch(list(lists), ["elements", *_LEVELS]) for lists in columns
        )
        for chunk in arrays.split_batches(
            batches, _SLAB_ELEMENTS, lambda batch: batch[0].value_lengths()
        ):
            masks = []
            for elements, *levels in zip(*map(_iter_tuple_lists, chunk.columns)):
                importances = (
                    {node: Importance(*stats) for node, *stats in level}
                    for level in levels
                )
                masks.append(
                    compute_main_text_mask(
                        [*map(Element._make, elements)], *importances, trust_markup
                    )
                )
            yield pa.array(masks, pa.list_(pa.bool_()))

    return compute_masks(
        "elements", *(F.coalesce(level, F.array()) for level in _LEVELS)
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    return pages.select(
        "page_id", "url", host.alias("host"), text_or_empty("html").alias("text")
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[tuple[str, PageTree]]:
    """Yield each page's host and parsed tree. The host is hashed into every node ID."""
    for host, html in zip(batch["host"].to_pylist(), batch["text"]):
        yield host, PageTree(html.as_py(), _hash_text(host))


def _extract_features(page: PageTree) -> set[tuple[int, bool, int]]:
    """Return ``(node, is_style, hash)`` features for each node's style and each of its text blocks.

    All captions map to the same feature, since they usually differ only by a count.
    """
    features = [
        (node, True, "|".join(labels)) for node, labels in page.styles().items()
    ]
    blocks = ((page.elements[index], text) for index, text in page.blocks)
    features += [
        (element.node, False, "" if element.is_caption else text)
        for element, text in blocks
    ]
    return {(node, is_style, _hash_text(text)) for node, is_style, text in features}


def _hash_layout(page: PageTree) -> int:
    return sum({element.node for element in page.elements}) % 2**63


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _iter_tuple_lists(lists: pa.ListArray) -> Iterator[list[tuple]]:
    fields = (
        field.to_numpy(zero_copy_only=False).tolist()
        for field in lists.flatten().flatten()
    )
    rows = zip(*fields)
    return (list(islice(rows, length)) for length in lists.value_lengths().to_pylist())
