"""Extract article text from web pages using per-host wrapper induction.

Every page contributes to its host's wrapper (see :mod:`headworks.llm.wrappers`). Aggregation runs in stages to handle
skew, so even a host with a third of all pages is never processed by a single task. Each task first merges its pages
with identical structure. Structures are then aligned per layout, and layouts per host, each with a partial aggregation
over hash buckets first. When a wrapper reaches its size limit a new one is started, and each page is extracted with
the wrapper that contains its structure. Alignment order is determined by the structures themselves, so wrappers do not
depend on partitioning.

A wrapper records the host's text and link text lengths for each slot, and which texts are constant. These statistics
identify the article's slots, even on pages where the article is shorter than the surrounding boilerplate.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, reduce
from hashlib import blake2b
from itertools import groupby, islice, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)

from headworks.llm.markup import HEADINGS, Page, Tag
from headworks.llm.tasks import batch_udf, map_batches
from headworks.llm.wrappers import (
    GROUP,
    PROSE,
    Node,
    Slot,
    add_counts,
    format_expression,
    build_page_expression,
    merge,
    size_of,
)
from headworks.operators.joins import skew_aware_join
from headworks.session import materialize

MAX_WRAPPER_NODES = 2000
SLICES_PER_HOST = 16
_MAX_BUFFERED_STRUCTURES = 1000
# Fewer pages than this may share a text by chance.
_MIN_SUPPORT_PAGES = 3
# Each row holds either the wrapper for one of a host's parts, or the id of a member merged into that part.
_PARTS_SCHEMA = pa.schema(
    {
        "host": "string",
        "layout": "string",
        "part": "string",
        "member": "string",
        "wrapper": "binary",
    }
)
_PARTS_DDL = ", ".join(f"{field.name} {field.type}" for field in _PARTS_SCHEMA)
_FIRST_PART = "0.0"


class _FilledSlot(NamedTuple):
    """A slot that has text on the current page, with its path from the root node."""

    slot: Slot
    path: tuple[Node, ...]

    def within(self, *tag_names: str) -> bool:
        return any(node.tag.name in tag_names for node in self.path)

    def under(self, ancestor: Node) -> bool:
        return any(node is ancestor for node in self.path)

    @property
    def containers(self) -> list[Node]:
        return list(takewhile(lambda node: node.tag != PROSE, self.path))

    @property
    def is_constant(self) -> bool:
        return self.slot.constant is not None and self.slot.pages > 1

    @property
    def weight(self) -> float:
        """Average characters per page in this slot, with link text and constant text heavily down-weighted."""
        return (
            (self.slot.chars - 0.95 * self.slot.link_chars)
            / self.slot.pages
            * (0.02 if self.is_constant else 1)
        )


def _filled_slots(node: Node, ancestors: tuple[Node, ...] = ()) -> list[_FilledSlot]:
    if not node.slot:
        path = (*ancestors, node)
        return [filled for child in node.body for filled in _filled_slots(child, path)]
    slot, blocks = node.slot, node.slot.found
    if not slot.pages:
        chars = sum(len(block.text) for block in blocks)
        link_chars = sum(block.link_chars for block in blocks)
        slot = Slot(None, 1, len(blocks), chars, link_chars, blocks)
    return [_FilledSlot(slot, ancestors)] if blocks else []


def _drop_boilerplate_slots(slots: Sequence[_FilledSlot]) -> list[_FilledSlot]:
    """Drop slots that the markup flags as boilerplate, such as menus, ads and comments.

    Two false positives are kept: a container around the title and most of the text, and the article's own header.
    """
    flagged_by_slot = [
        [node for node in filled.path if node.tag.is_furniture] for filled in slots
    ]
    candidate_ids = {
        id(node)
        for filled in slots
        for depth, descendant in enumerate(filled.path)
        if descendant.tag.name in ("h1", "main")
        for node in filled.path[:depth]
        if node.tag.is_furniture and not node.tag.is_header
    }
    subtree_weights = Counter()
    for filled, flagged in zip(slots, flagged_by_slot) if candidate_ids else ():
        subtree_weights.update(dict.fromkeys(map(id, flagged), filled.weight))
    half_weight = sum(filled.weight for filled in slots) / 2
    container_ids = {
        node_id for node_id in candidate_ids if subtree_weights[node_id] > half_weight
    }

    def is_content(filled: _FilledSlot, flagged: Sequence[Node]) -> bool:
        flagged = [node for node in flagged if id(node) not in container_ids]
        if not flagged or not all(node.tag.is_header for node in flagged):
            return not flagged
        if filled.within("h1"):
            return filled.within("article", "main") or (
                filled.slot.pages > 1 and not filled.is_constant
            )
        return filled.within("article") and filled.within(*HEADINGS)

    return [
        filled
        for filled, flagged in zip(slots, flagged_by_slot)
        if is_content(filled, flagged)
    ]


def _has_similar_siblings(parent: Node, child: Node) -> bool:
    """Return whether ``child`` is one of several similar sections or paragraphs."""
    is_named = child.tag.style or child.tag.name == "section"
    return (
        child.repeated
        or parent.repeated
        or bool(is_named and sum(node.tag == child.tag for node in parent.body) > 1)
    )


def _find_article_node(
    title: _FilledSlot | None, anchor: _FilledSlot, all_slots: Sequence[_FilledSlot]
) -> Node:
    """Find the node that contains the article, given ``anchor``, the slot of its main text."""
    containers = anchor.containers
    common_ancestors = [node for node in containers if title and title.under(node)]
    for candidates in (common_ancestors, containers):
        if articles := [node for node in candidates if node.tag.name == "article"]:
            return articles[-1]
    if common_ancestors and not all(
        filled.under(common_ancestors[-1]) for filled in all_slots
    ):
        return common_ancestors[-1]
    while len(containers) > 1 and _has_similar_siblings(*containers[-2:]):
        containers.pop()
    return containers[-1]


def _article_slots(aligned: Node) -> list[_FilledSlot]:
    all_slots = _filled_slots(aligned)
    slots = _drop_boilerplate_slots(all_slots)
    if not slots:
        return []
    titles = [filled for filled in slots if filled.within("h1")]
    title = max(
        titles,
        key=lambda filled: (filled.within("article"), not filled.is_constant),
        default=None,
    )
    if title and title.within("article"):
        return _filter_content_slots(
            _find_article_node(title, title, all_slots), slots, title
        )

    # Comments and teasers can outweigh the article but come after it, so take the first high-weight slot after the title.
    candidates = (slots[slots.index(title) + 1 :] if title else None) or slots
    weights = [
        filled.weight * (3 if filled.within("article", "main") else 1)
        for filled in candidates
    ]
    anchor = next(
        filled
        for filled, weight in zip(candidates, weights)
        if weight >= max(weights) / 4
    )
    return _filter_content_slots(
        _find_article_node(title, anchor, all_slots), slots, title, anchor
    )


def _filter_content_slots(
    region: Node,
    slots: Sequence[_FilledSlot],
    title: _FilledSlot | None,
    anchor: _FilledSlot | None = None,
) -> list[_FilledSlot]:
    """Return the title and the slots under ``region``, excluding link lists, record lists and static template text."""
    region_slots = [filled for filled in slots if filled.under(region)]
    anchor = anchor or max(region_slots, key=lambda filled: filled.weight)
    anchor_path_tags = {node.tag for node in anchor.path}
    slot_counts = Counter(id(node) for filled in region_slots for node in filled.path)

    def is_boilerplate(filled: _FilledSlot) -> bool:
        is_link_list = (
            2 * filled.slot.link_chars > filled.slot.chars
            and not filled.within(*HEADINGS)
        )
        is_frequent = filled.slot.pages >= max(
            _MIN_SUPPORT_PAGES, anchor.slot.pages / 2
        )
        repeated_nodes = (
            node
            for node in filled.containers
            if node.repeated and node.tag not in anchor_path_tags
        )
        is_record = any(
            slot_counts[id(node)] > 1
            for node in repeated_nodes
            if node.tag.name == "div"
        )
        return (
            is_link_list
            or is_record
            or (filled.is_constant and is_frequent and not anchor.is_constant)
        )

    content = [
        filled
        for filled in region_slots
        if filled is anchor or filled is title or not is_boilerplate(filled)
    ]
    return (
        [title, *content]
        if title and not title.under(region) and not title.is_constant
        else content
    )


def main_text(html: str, wrapper: Node | None = None) -> str:
    """Extract the article text of one page. Slots not covered by the wrapper are scored from this page alone."""
    page = build_page_expression(Page(html).root, capture=True)
    slots = _article_slots(merge(wrapper, page) if wrapper else page)
    return "\n".join(
        block.text
        for block in sorted(block for filled in slots for block in filled.slot.found)
    )


def extract_host(url: Column) -> Column:
    """Return the URL's lowercased host, or an empty string if it has none."""
    host = regexp_extract(
        url.cast("string"),
        r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)",
        1,
    )
    return lower(coalesce(host, lit("")))


def _digest(text: str) -> str:
    return blake2b(text.encode(), digest_size=8).hexdigest()


def _structure_hash(page: Node) -> str:
    return _digest(format_expression(page, constants=False))


def _layout_tags(node: Node) -> set[Tag]:
    """Collect the tags outside prose nodes. Pages with the same tag set share a layout."""
    return (
        set()
        if node.tag == PROSE
        else {node.tag}.union(*map(_layout_tags, node.body)) - {GROUP}
    )


def _as_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 256)):
        yield pa.RecordBatch.from_pylist(chunk, _PARTS_SCHEMA)


def _merge_equal_structures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    buffer: dict[tuple[str, str], Node] = {}

    def flush() -> Iterator[dict]:
        for (host, structure), node in buffer.items():
            layout = _digest(repr(sorted(_layout_tags(node))))
            yield {
                "host": host,
                "layout": layout,
                "part": structure,
                "wrapper": pickle.dumps(node),
            }
        buffer.clear()

    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = build_page_expression(Page(html).root)
            key = host, _structure_hash(page)
            buffer[key] = add_counts(buffer[key], page) if key in buffer else page
            if len(buffer) > _MAX_BUFFERED_STRUCTURES:
                yield from flush()
    yield from flush()


def _build_wrapper_parts(
    host: str, group_id: int, rows: Iterable[dict], max_nodes: int
) -> Iterator[dict]:
    """Merge a group's expressions in order, starting a new part whenever the wrapper would exceed its size limit."""
    wrapper, part, part_index, limit = None, {}, 0, 0
    for (layout, member), member_rows in groupby(
        rows, lambda row: (row["layout"], row["part"])
    ):
        expression = reduce(
            add_counts, (pickle.loads(row["wrapper"]) for row in member_rows)
        )
        # Raise the limit for large pages so that they can still be merged with each other.
        member_limit = max(max_nodes, 2 * size_of(expression))
        if wrapper and size_of(merged := merge(wrapper, expression)) <= max(
            limit, member_limit
        ):
            wrapper, limit = merged, max(limit, member_limit)
        else:
            if wrapper:
                yield {**part, "wrapper": pickle.dumps(wrapper)}
            part = {"host": host, "layout": layout, "part": f"{group_id}.{part_index}"}
            wrapper = expression
            part_index = part_index + 1
            limit = member_limit
        yield {**part, "member": member}
    yield {**part, "wrapper": pickle.dumps(wrapper)}


def _align_groups(parts: DataFrame, group_key: Column, max_nodes: int) -> DataFrame:
    """Merge each group's parts into larger ones, streaming them in deterministic order and recording membership."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (host, group_id), members in groupby(
            rows, lambda row: (row["host"], row["group"])
        ):
            yield from _build_wrapper_parts(host, group_id, members, max_nodes)

    partitioned = (
        parts.where(col("member").isNull())
        .withColumn("group", group_key)
        .repartition("host", "group")
    )
    ordered = partitioned.sortWithinPartitions("host", "group", "layout", "part")
    return materialize(
        map_batches(
            ordered, lambda batches: _as_batches(merge_partition(batches)), _PARTS_DDL
        )
    )


def _map_structures_to_parts(stages: Sequence[DataFrame]) -> DataFrame:
    """Map page structures to final parts by tracing membership back through the stages. Skips each host's first part."""
    *earlier, last = (stage.where(col("member").isNotNull()) for stage in stages)
    routes = last.where(col("part") != _FIRST_PART)
    for stage in () if routes.isEmpty() else reversed(earlier):
        part_lookup = materialize(
            routes.select(xxhash64("host", "member").alias("key"), "part")
        )
        routes = skew_aware_join(
            stage.withColumn("key", xxhash64("host", "part")).drop("part"),
            part_lookup,
            "key",
            "member",
        )
    return routes.select(*_PARTS_SCHEMA.names)


def infer_wrappers(
    pages: DataFrame,
    max_nodes: int = MAX_WRAPPER_NODES,
    n_buckets: int = SLICES_PER_HOST,
) -> DataFrame:
    """Infer a ``wrapper`` per ``host`` and ``part`` from the pages' ``url`` and ``html``, and materialize the result.

    A wrapper is limited to ``max_nodes`` or twice the size of its largest member, whichever is greater. On overflow
    the host gets an additional part, with one null-wrapper row for each ``member`` structure. Each page contributes to
    exactly one part. Pages without a host share no template and get no wrapper. Wrappers are pickled, so only load
    them from trusted sources.
    """

    def hash_bucket(col_name: str) -> Column:
        return pmod(xxhash64(col_name), lit(n_buckets))

    with_host = pages.select(
        extract_host(col("url")).alias("host"), col("html").cast("string")
    )
    valid_pages = with_host.where((col("host") != "") & (col("html") != ""))
    parts = map_batches(
        valid_pages,
        lambda batches: _as_batches(_merge_equal_structures(batches)),
        _PARTS_DDL,
    )
    stages = []
    for group_key in (
        xxhash64("layout", hash_bucket("part")),
        xxhash64("layout"),
        hash_bucket("layout"),
        lit(0),
    ):
        stages.append(parts := _align_groups(parts, group_key, max_nodes))
    return materialize(
        parts.where(col("member").isNull())
        .union(_map_structures_to_parts(stages))
        .drop("layout"),
        "none",
    )


def _with_part(pages: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the ``part`` that contains each page's structure. Only pages from hosts with multiple parts are parsed."""
    if routes.isEmpty():
        return pages.withColumn("part", lit(_FIRST_PART))

    def hash_structures(html_batch: pa.Array) -> pa.Array:
        parsed = (
            build_page_expression(Page(html or "").root)
            for html in html_batch.to_pylist()
        )
        return pa.array(map(_structure_hash, parsed), pa.string())

    keyed = pages.withColumn("page_key", xxhash64("host", "html"))
    pages_to_route = skew_aware_join(
        keyed, materialize(routes.select("host").distinct()), "host", "page_id"
    )
    structure = batch_udf(pages.sparkSession, hash_structures, "string")("html")
    route_keys = materialize(
        pages_to_route.select(
            "page_id", "page_key", xxhash64("host", structure).alias("key")
        )
    )
    part_lookup = materialize(
        routes.select(xxhash64("host", "member").alias("key"), "part")
    )
    routed = materialize(
        skew_aware_join(route_keys, part_lookup, "key", "page_id")
        .select("page_key", "part")
        .distinct()
    )
    return skew_aware_join(keyed, routed, "page_key", "page_id", "left").fillna(
        {"part": _FIRST_PART}
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text``, one block per line, for each row.

    Character references are decoded, and whitespace within a block is collapsed. Null or empty HTML, or a page without
    an article, yields empty text. Unclosed and stray tags are repaired. Duplicate rows are preserved. An unseen
    structure falls back to its host's first wrapper; if the host has none, the page is extracted without a wrapper.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_wrapper = lru_cache(maxsize=128)(pickle.loads)
        for batch in batches:
            rows = zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist())
            texts = [
                main_text(html or "", wrapper and load_wrapper(wrapper))
                for html, wrapper in rows
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    columns = (
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    with_host = pages.select(*columns, extract_host(col("url")).alias("host"))
    join_key = xxhash64("host", "part").alias("key")
    is_route = col("member").isNotNull()
    routed = _with_part(with_host, wrappers.where(is_route)).select(
        "page_id", "url", "html", join_key
    )
    with_wrapper = skew_aware_join(
        routed,
        wrappers.where(~is_route).select(join_key, "*"),
        "key",
        "page_id",
        "left",
    )
    return map_batches(
        with_wrapper.drop("key", "host", "part", "member"),
        extract,
        "page_id long, url string, text string",
    )
