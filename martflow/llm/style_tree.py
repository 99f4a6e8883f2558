"""Extract the main text of web pages using site style trees (Yi, Liu and Li, KDD 2003).

The pages of a host are merged into one tree, in which elements with the same path share a node. Boilerplate repeats
across pages, so a node's importance increases with the entropy of its presentation (its child sequences) and of its
content (its text blocks). Low-importance subtrees are then pruned from each page.

Entropy cannot distinguish reader comments or rotating ads from articles, and gives no signal for hosts with only one
or two pages. Page-level heuristics cover these cases: link text and elements marked up as menus, comments or similar
get zero weight, and the article must be the subtree containing both the headline and the most important text.

Nodes are keyed by a hash of their host and path, so merging is a sum by key with partial aggregation. No task has to
process an entire host, and only hashes are shuffled to build the trees.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    log,
    map_from_entries,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from martflow.llm.outline import DECLARED, HEADER, NAMED, Block, Outline
from martflow.llm.tasks import map_batches, text_blocks, text_column, make_text_udf
from martflow.llm.text import find_sorted
from martflow.llm.url_reputation import url_host
from martflow.operators.joins import skew_join
from martflow.sources.storage import materialize, unique_name

_SKELETON_FIELDS = "page long, host string, story long, nodes array<struct<node: long, style: long, texts: array<long>>>"
_IMPORTANCE_COLUMNS = ("styles", "presentation", "content")
_DEFAULT_IMPORTANCE = (1, 1.0, 1.0)

# A node's own presentation is weighted against its descendants by 1 - 0.9 ^ styles, so more styles give it more weight.
_ATTENUATION = 0.9

# Weight multiplier and minimum importance for text inside an <article> when selecting the main text.
_ARTICLE_WEIGHT, _ARTICLE_FLOOR = 4, 0.05


@dataclass(frozen=True)
class PruningConfig:
    """Settings for pruning low-importance subtrees.

    A subtree is pruned if its importance (0 to 1) is below `threshold`, or below `threshold` squared within the
    article. Nodes on fewer than `least_pages` pages are treated as important. If `use_markup` is false, hints from
    tags and names are ignored.
    """

    threshold: float = 0.5
    least_pages: int = 3
    use_markup: bool = True


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text, seed) >> 1


def _node_keys(outline: Outline, host: str) -> list[int]:
    """Return each node's key in its host's tree. Same-label siblings are distinguished by position and count."""
    sibling_counts = Counter((node.parent, node.label) for node in outline.nodes)
    seen = Counter()
    keys = [_hash(host)]
    for node in outline.nodes[1:]:
        sibling_key = node.parent, node.label
        seen[sibling_key] += 1
        keys.append(
            _hash(
                f"{node.label} {seen[sibling_key]}/{sibling_counts[sibling_key]}",
                keys[node.parent],
            )
        )
    return keys


def _subtree_sums(outline: Outline, values: Sequence[float]) -> list[float]:
    sums = list(values)
    for index in range(len(sums) - 1, 0, -1):
        sums[outline.nodes[index].parent] += sums[index]
    return sums


def _classify_nodes(
    outline: Outline, pruning: PruningConfig
) -> tuple[list[bool], list[int]]:
    """Return each node's markup-based boilerplate flag and the index of its outermost <article> (0 if none).

    Name-based hints are ignored for wrappers, which contain most of the page's text and its first headline or article.
    """
    nodes = outline.nodes
    is_boilerplate = [False] * len(nodes)
    article_roots = [0] * len(nodes)
    if not pruning.use_markup:
        return is_boilerplate, article_roots
    headline_nodes = {block.node for block in outline.blocks if block.is_headline}
    is_landmark = [
        index in headline_nodes or node.tag in ("article", "main")
        for index, node in enumerate(nodes)
    ]
    landmark_counts = _subtree_sums(outline, is_landmark)
    non_link_chars = _subtree_sums(
        outline, [node.chars - node.link_chars for node in nodes]
    )
    in_content = [False] * len(nodes)
    content_started = is_landmark[0]
    for index, node in enumerate(nodes[1:], start=1):
        is_wrapper = (
            not content_started
            and landmark_counts[index]
            and 2 * non_link_chars[index] > non_link_chars[0]
        )
        has_boilerplate_hint = (
            node.hint == NAMED
            and not is_wrapper
            or node.hint == HEADER
            and not in_content[node.parent]
        )
        is_boilerplate[index] = (
            is_boilerplate[node.parent] or node.hint == DECLARED or has_boilerplate_hint
        )
        in_content[index] = in_content[node.parent] or node.tag in ("article", "main")
        article_roots[index] = article_roots[node.parent] or index * (
            node.tag == "article"
        )
        content_started = content_started or (
            not is_boilerplate[index] and is_landmark[index] and node.tag != "main"
        )
    return is_boilerplate, article_roots


def _build_skeleton(
    html: str, host: str, pruning: PruningConfig
) -> tuple[int, list[tuple]]:
    """Return a hash of the page's non-boilerplate text, and each node's key, style hash and text block hashes."""
    outline = Outline(html)
    is_boilerplate, _ = _classify_nodes(outline, pruning)
    text_hashes = [set() for _ in outline.nodes]
    content_hash = 0
    for block in outline.blocks:
        text_hashes[block.node].add(_hash(block.text))
        content_hash = (
            content_hash
            if is_boilerplate[block.node]
            else _hash(block.text, content_hash)
        )
    style_hashes = (_hash(" ".join(node.style)) for node in outline.nodes)
    return content_hash, list(
        zip(_node_keys(outline, host), style_hashes, map(sorted, text_hashes))
    )


def _ancestor_path(outline: Outline, node: int) -> Iterator[int]:
    while node:
        yield node
        node = outline.nodes[node].parent
    yield 0


def _find_headline(
    outline: Outline, main_node: int, is_important: Sequence[bool]
) -> Block | None:
    """Return the last important headline at or before the start of the main text."""
    headline = None
    for block in outline.blocks:
        if block.is_headline and (is_important[block.node] or block.node == main_node):
            headline = block
        if block.node == main_node:
            break
    return headline


def _composite_importance(
    outline: Outline,
    node_stats: Sequence[tuple],
    node_importance: Sequence[float],
    char_counts: Sequence[int],
) -> list[float]:
    """Return each subtree's length-weighted mean importance, boosted where its presentation entropy is higher."""
    weighted_sums = _subtree_sums(
        outline,
        [importance * count for importance, count in zip(node_importance, char_counts)],
    )
    lengths = _subtree_sums(outline, char_counts)
    composite = []
    for (styles, presentation, _), total, length in zip(
        node_stats, weighted_sums, lengths
    ):
        mean = total / max(length, 1)
        composite.append(
            mean + (1 - _ATTENUATION**styles) * max(presentation - mean, 0)
        )
    return composite


def _prune(
    outline: Outline, node_stats: Sequence[tuple], pruning: PruningConfig
) -> str:
    """Return the page text without low-importance subtrees, given each node's (styles, presentation, content)."""
    nodes, (is_boilerplate, article_roots) = outline.nodes, _classify_nodes(
        outline, pruning
    )
    char_counts = [
        0 if excluded else node.chars for node, excluded in zip(nodes, is_boilerplate)
    ]
    non_link_ratios = [
        1 - node.link_chars / count if count else 0
        for node, count in zip(nodes, char_counts)
    ]
    node_importance = [
        content * ratio for (_, _, content), ratio in zip(node_stats, non_link_ratios)
    ]
    composite = _composite_importance(outline, node_stats, node_importance, char_counts)
    relaxed_threshold = pruning.threshold**2

    def score_node(index: int) -> float:
        if article_roots[index]:
            return (
                _ARTICLE_WEIGHT
                * max(node_importance[index], _ARTICLE_FLOOR * non_link_ratios[index])
                * char_counts[index]
            )
        return (
            node_importance[index] * char_counts[index]
            if node_importance[index] >= relaxed_threshold
            else 0
        )

    main_node = max(range(len(nodes)), key=score_node)
    if not score_node(main_node):
        return ""
    main_path = set(_ancestor_path(outline, main_node))
    headline = _find_headline(
        outline,
        main_node,
        [importance >= pruning.threshold for importance in node_importance],
    )
    if article_roots[main_node]:
        content_root = article_roots[main_node]
    elif headline:
        content_root = next(
            index
            for index in _ancestor_path(outline, headline.node)
            if index in main_path
        )
    else:
        content_root = max(
            (
                index
                for index in main_path
                if pruning.use_markup and nodes[index].tag == "main"
            ),
            default=0,
        )

    # An article may continue in siblings with the same label as its first part.
    in_article, eligible, keep_subtree, keep_text = (
        [False] * len(nodes) for _ in range(4)
    )
    for index, node in enumerate(nodes):
        in_article[index] = in_article[node.parent] or index == content_root != 0
        eligible[index] = eligible[node.parent] or (node.parent, node.label) == (
            nodes[content_root].parent,
            nodes[content_root].label,
        )
        threshold = relaxed_threshold if in_article[index] else pruning.threshold
        keep_subtree[index] = index in main_path or (
            keep_subtree[node.parent] and composite[index] >= threshold
        )
        keep_text[index] = index == main_node or (
            eligible[index]
            and keep_subtree[index]
            and node_importance[index] >= threshold
        )
    return "\n\n".join(
        block.text
        for block in outline.blocks
        if keep_text[block.node] or block is headline
    )


def _page_columns(url: str, html: str) -> tuple[Column, Column, Column]:
    host = url_host(text_column(url))
    markup = coalesce(text_column(html), lit(""))
    return (
        markup.alias("text"),
        host.alias("host"),
        xxhash64(host, markup).alias("page"),
    )


def _build_page_skeletons(
    pages: DataFrame, pruning: PruningConfig, url: str, html: str
) -> DataFrame:
    def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in text_blocks(batches):
            rows = zip(block["text"].to_pylist(), block["host"].to_pylist())
            yield [
                block["page"],
                block["host"],
                *zip(*(_build_skeleton(*row, pruning) for row in rows)),
            ]

    return materialize(
        map_batches(
            pages.select(*_page_columns(url, html)), parse_pages, _SKELETON_FIELDS
        )
    )


def _merge_skeletons(skeletons: DataFrame, pruning: PruningConfig) -> DataFrame:
    deduplicated = skeletons.groupBy("host", "story").agg(
        min_by("nodes", "page").alias("nodes")
    )
    features = deduplicated.select("host", inline("nodes")).select(
        "host",
        "node",
        posexplode(array_prepend("texts", col("style"))).alias("place", "feature"),
    )
    feature_counts = features.groupBy(
        "host", "node", (col("place") == 0).alias("is_style"), "feature"
    ).count()
    count = col("count")
    is_style = col("is_style")
    page_count = F.sum(when(is_style, count))

    def compute_entropy(condition: Column) -> Column:
        repetition = try_divide(
            F.sum(when(condition, count * log(count))),
            F.sum(when(condition, count)) * log(page_count),
        )
        return F.round(1 - coalesce(repetition, lit(0.0)), 9)

    node_stats = feature_counts.groupBy("host", "node").agg(
        page_count.alias("pages"),
        count_if(is_style).alias("styles"),
        compute_entropy(is_style).alias("presentation"),
        compute_entropy(~is_style).alias("content"),
    )
    return materialize(node_stats.filter(col("pages") >= pruning.least_pages))


def site_style_trees(
    pages: DataFrame,
    pruning: PruningConfig = PruningConfig(),
    *,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return one row per `host` and `node` with counts of `pages` and `styles`, plus `presentation` and `content`.

    The last two are 1 - mean(log c) / log(pages) over all occurrences of a style or text block, where c is the number
    of pages that have it at that node. This is the entropy in base `pages`: 0 if all pages agree, 1 if all differ.
    Pages are deduplicated by their non-boilerplate text, so copies do not make an article look like a template.
    """
    return _merge_skeletons(_build_page_skeletons(pages, pruning, url, html), pruning)


class _NodeImportanceLookup:
    """Node importance lookup table, stored as compact arrays for broadcasting."""

    def __init__(self, trees: DataFrame):
        table = trees.select("node", *_IMPORTANCE_COLUMNS).toArrow().sort_by("node")
        self._keys = table["node"].to_numpy()
        self._rows = np.vstack(
            [
                np.stack(
                    [table[name].to_numpy() for name in _IMPORTANCE_COLUMNS], axis=1
                ),
                _DEFAULT_IMPORTANCE,
            ]
        )

    def lookup(self, keys: Sequence[int]) -> list:
        return self._rows[find_sorted(self._keys, np.array(keys))].tolist()


def extract_main_text(
    pages: DataFrame,
    pruning: PruningConfig = PruningConfig(),
    *,
    trees: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
    output: str = "text",
    broadcast_nodes: int = 1_000_000,
) -> DataFrame:
    """Add a column `output` with the article text blocks of each full page, in page order, joined by two newlines.

    The trees are built from all pages unless `trees` provides the `site_style_trees` of an earlier crawl. This lets a
    small crawl reuse statistics from a large one; nodes missing from those trees are treated as important. Trees with
    up to `broadcast_nodes` nodes in total (32 bytes each) are broadcast. Above that, each page is joined with its own
    nodes, which gives the same result.

    Null or empty HTML and pages without an article produce empty text. Malformed markup is parsed on a best-effort
    basis. Pages without a host are grouped under the empty host. Ties for the main text go to the first node. All rows
    are preserved, including duplicates, and empty input returns no rows. An existing `output` column is replaced and
    all other columns are preserved.
    """
    spark, (markup, host, page_hash) = pages.sparkSession, _page_columns(url, html)
    get_skeletons = functools.cache(
        lambda: _build_page_skeletons(pages, pruning, url, html)
    )
    trees = _merge_skeletons(get_skeletons(), pruning) if trees is None else trees

    def parse_outlines(
        texts: pa.Array, hosts: pa.Array
    ) -> Iterator[tuple[Outline, list[int]]]:
        for text, hostname in zip(texts.to_pylist(), hosts.to_pylist()):
            outline = Outline(text)
            yield outline, _node_keys(outline, hostname)

    if trees.count() <= broadcast_nodes:
        broadcast_lookup = spark.sparkContext.broadcast(_NodeImportanceLookup(trees))

        def extract_with_broadcast(*columns: pa.Array) -> list:
            return [
                [
                    _prune(outline, broadcast_lookup.value.lookup(keys), pruning)
                    for outline, keys in parse_outlines(*columns)
                ]
            ]

        return pages.withColumn(
            output,
            make_text_udf(spark, extract_with_broadcast, "text string")(markup, host)[
                "text"
            ],
        )

    def prune_page(
        stats_by_key: Mapping[int, dict], outline: Outline, keys: Sequence[int]
    ) -> str:
        return _prune(
            outline,
            [
                (
                    tuple(stats_by_key[key].values())
                    if key in stats_by_key
                    else _DEFAULT_IMPORTANCE
                )
                for key in keys
            ],
            pruning,
        )

    def extract_with_join(
        texts: pa.Array, hosts: pa.Array, node_stats: pa.Array
    ) -> list:
        return [
            [
                prune_page(dict(entries or ()), *row)
                for entries, row in zip(
                    node_stats.to_pylist(), parse_outlines(texts, hosts)
                )
            ]
        ]

    join_key = f"_page_{unique_name()}"
    stats_col = f"_nodes_{unique_name()}"
    page_nodes = (
        get_skeletons()
        .select(col("page").alias(join_key), explode("nodes.node").alias("node"))
        .distinct()
    )
    stats_map = map_from_entries(
        collect_list(struct("node", struct(*_IMPORTANCE_COLUMNS)))
    )
    stats_by_page = (
        skew_join(page_nodes, trees, "node")
        .groupBy(join_key)
        .agg(stats_map.alias(stats_col))
    )
    joined = skew_join(
        pages.withColumn(join_key, page_hash), stats_by_page, join_key, "left"
    )
    main_text = make_text_udf(spark, extract_with_join, "text string")(
        markup, host, col(stats_col)
    )["text"]
    return joined.withColumn(output, main_text).drop(join_key, stats_col)
