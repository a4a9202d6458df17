"""Infer union-free regular expressions over tags and text by alignment (Crescenzi et al., "RoadRunner", 2001).

Each page starts as an expression that matches only itself. Aligning two expressions yields one that matches the pages
of both:

* on a text mismatch, a constant becomes a slot;
* on a tag mismatch, the extra tags become a repeated group if they continue a run of similar siblings, and an
  optional group otherwise.

Extraction uses the same alignment between a site's wrapper and one page, capturing the page's blocks in the slots.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Hashable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import groupby, takewhile
from operator import add
from typing import NamedTuple

from headworks.llm.markup import PROSE_TAGS, Block, Element, Tag

TEXT, GROUP, PROSE = Tag("#text"), Tag("#group"), Tag("#prose")

_MAX_REPEAT_LENGTH = 4
# This many similar siblings in one page count as a list. Shorter runs need a page with a different count to confirm.
_MIN_CONFIDENT_REPEATS = 4
# Alignment is cubic in the worst case, so two longer sibling sequences are split and aligned in halves.
_MAX_ALIGNMENT_LENGTH = 64


class Slot(NamedTuple):
    """Text statistics for one template position. ``constant`` is the text checksum, or None if pages differ."""

    constant: int | None
    pages: int
    blocks: int
    chars: int
    link_chars: int
    found: tuple[Block, ...] = ()


class Node(NamedTuple):
    """An expression node: an element with a ``body``, text with a ``slot``, or a group of siblings."""

    tag: Tag
    body: tuple[Node, ...] = ()
    slot: Slot | None = None
    optional: bool = False
    repeated: bool = False


def format_expression(node: Node, constants: bool = True) -> str:
    """Format an expression as a readable string, such as ``<ul>(<li>(#text)+</li>)+</ul>``."""
    inner = "".join([format_expression(child, constants) for child in node.body])
    if node.slot:
        inner = "#constant" if constants and node.slot.constant is not None else "#text"
    elif node.tag not in (GROUP, PROSE):
        style = f".{node.tag.style}" * bool(node.tag.style) + "!" * (
            node.tag.is_furniture + node.tag.is_header
        )
        inner = f"<{node.tag.name}{style}>{inner}</{node.tag.name}>"
    quantifier = ("", "?", "+", "*")[node.optional + 2 * node.repeated]
    return f"({inner}){quantifier}" if quantifier else inner


def size_of(node: Node) -> int:
    return 1 + sum(map(size_of, node.body))


def build_page_expression(root: Element | Block, capture: bool = False) -> Node:
    """Build the expression for one page. With ``capture``, slots hold their blocks and do not affect the counts.

    Authors mix paragraphs, headings and lists freely, so such runs are generalised to ``(h2? p? ul? ...)+`` up front.
    """
    if isinstance(root, Block):
        checksum = zlib.crc32(root.text.encode())
        slot = (
            Slot(checksum, 0, 0, 0, 0, (root,))
            if capture
            else Slot(checksum, 1, 1, len(root.text), root.link_chars)
        )
        return Node(TEXT, (), slot)
    children = [build_page_expression(child, capture) for child in root.children]
    if len(children) == 1 and children[0].slot:
        return Node(root.tag, (Node(PROSE, (children[0],), None, False, True),))
    body: list[Node] = []
    non_empty = (child for child in children if child.slot or child.body)
    for is_prose, run in groupby(
        non_empty, lambda child: child.tag is TEXT or child.tag.name in PROSE_TAGS
    ):
        body += [_make_prose_node(list(run), neighbours=True)] if is_prose else run
    return Node(root.tag, _collapse_repeats(body))


def _tag(node: Node) -> Tag:
    return node.tag


def _tag_signature(node: Node) -> Hashable:
    """Return a node's tag and its direct child tags, to distinguish elements that have no CSS class."""
    children = (
        member
        for child in node.body
        for member in (child.body if child.tag in (GROUP, PROSE) else [child])
    )
    return node.tag if node.tag == PROSE else (node.tag, frozenset(map(_tag, children)))


def _make_prose_node(members: Sequence[Node], neighbours: bool) -> Node:
    merged_by_tag = [
        merge_all(list(group), neighbours)
        for _, group in groupby(sorted(members, key=_tag), _tag)
    ]
    body = tuple(
        Node(node.tag, node.body, node.slot, len(merged_by_tag) > 1)
        for node in merged_by_tag
    )
    return Node(PROSE, body, None, False, True)


def _merge_slots(left: Slot, right: Slot, neighbours: bool) -> Slot:
    constant = left.constant if left.constant == right.constant else None
    if neighbours and constant is None and None not in (left.constant, right.constant):
        constant = left.constant + right.constant
    pages = max(left.pages, right.pages) if neighbours else left.pages + right.pages
    return Slot(constant, pages, *map(add, left[2:], right[2:]))


def add_counts(one: Node, other: Node) -> Node:
    """Merge two expressions with identical structure. This needs no alignment and is order-independent."""
    slot = one.slot and _merge_slots(one.slot, other.slot, neighbours=False)
    return Node(
        one.tag,
        tuple(map(add_counts, one.body, other.body)),
        slot,
        one.optional,
        one.repeated,
    )


def merge(one: Node, other: Node, neighbours: bool = False) -> Node:
    """Generalise two expressions with the same tag, from different pages or, with ``neighbours``, the same page."""
    slot, body = None, ()
    if one.slot:
        slot = _merge_slots(one.slot, other.slot, neighbours)
    elif len(one.body) == len(other.body) == 1 and one.body[0].tag == other.body[0].tag:
        body = (merge(one.body[0], other.body[0], neighbours),)
    elif one.tag == PROSE:
        body = _make_prose_node(one.body + other.body, neighbours).body
    else:
        body = _collapse_repeats(
            list(_align(one.body, other.body, neighbours, (_tag_signature, _tag)))
        )
    return Node(
        one.tag,
        body,
        slot,
        one.optional or other.optional,
        one.repeated or other.repeated,
    )


def merge_all(nodes: Sequence[Node], neighbours: bool) -> Node:
    """Merge nodes by divide and conquer to avoid quadratic copying of blocks on long pages."""
    if len(nodes) == 1:
        return nodes[0]
    mid = len(nodes) // 2
    return merge(
        merge_all(nodes[:mid], neighbours),
        merge_all(nodes[mid:], neighbours),
        neighbours,
    )


def _align(
    left: Sequence[Node],
    right: Sequence[Node],
    neighbours: bool,
    key_funcs: Sequence[Callable[[Node], Hashable]],
) -> Iterator[Node]:
    """Align nodes by the first key function, falling back to the next one for unmatched spans."""
    if not (key_funcs and left and right):
        yield from _resolve_mismatch(left, right, neighbours)
        return
    lkeys = list(map(key_funcs[0], left))
    rkeys = list(map(key_funcs[0], right))
    if lkeys != rkeys and min(len(lkeys), len(rkeys)) > _MAX_ALIGNMENT_LENGTH:
        yield from _align(
            left[: len(left) // 2], right[: len(right) // 2], neighbours, key_funcs
        )
        yield from _align(
            left[len(left) // 2 :], right[len(right) // 2 :], neighbours, key_funcs
        )
        return
    full_match = [("equal", 0, len(lkeys), 0, len(rkeys))]
    for opcode, *bounds in (
        full_match
        if lkeys == rkeys
        else SequenceMatcher(None, lkeys, rkeys, False).get_opcodes()
    ):
        left_span, right_span = (
            left[bounds[0] : bounds[1]],
            right[bounds[2] : bounds[3]],
        )
        if opcode == "equal":
            yield from [merge(a, b, neighbours) for a, b in zip(left_span, right_span)]
        else:
            yield from _align(left_span, right_span, neighbours, key_funcs[1:])


def _split_into_repetitions(group: Node, nodes: Sequence[Node]) -> list[Node]:
    """Split the leading nodes that belong to a repeated group into repetitions of that group."""
    member_tags = set(map(_tag, group.body)) if group.tag == GROUP else ()
    run = [
        node._replace(optional=False)
        for node in takewhile(lambda node: node.tag in member_tags, nodes)
    ]
    return [
        Node(GROUP, tuple(run[i : i + len(group.body)]))
        for i in range(0, len(run), len(group.body) or 1)
    ]


def _resolve_mismatch(
    left: Sequence[Node], right: Sequence[Node], neighbours: bool
) -> list[Node]:
    """Merge unmatched nodes into a compatible repeated group on the other side, or else mark them optional."""
    for (group, *rest), other_side in (
        ((left, right), (right, left)) if left and right else ()
    ):
        repetitions = _split_into_repetitions(group, other_side)
        if not rest and sum(len(repetition.body) for repetition in repetitions) == len(
            other_side
        ):
            return [merge(group, merge_all(repetitions, neighbours=True), neighbours)]
    return [node._replace(optional=True) for node in (*left, *right)]


def _optional_if_all(merged: Node, repetitions: Sequence[Node]) -> Node:
    """Mark a merged node as optional only if all of its repetitions are optional."""
    return merged._replace(
        optional=all(repetition.optional for repetition in repetitions)
    )


def _find_repeat_at(
    nodes: Sequence[Node], signatures: Sequence[Hashable], start: int
) -> tuple[Node, int]:
    """Return the repeated group at ``start`` and the number of nodes it spans, or else ``(nodes[start], 1)``."""
    for period in range(1, min(_MAX_REPEAT_LENGTH, (len(nodes) - start) // 2) + 1):
        pattern = signatures[start : start + period]
        stop = start + period
        while signatures[stop : stop + period] == pattern:
            stop += period
        run = nodes[start:stop]
        repetitions = [
            Node(GROUP, tuple(run[i : i + period])) for i in range(0, len(run), period)
        ]
        count_varies = any(
            all(node.optional or node.repeated for node in group.body)
            for group in repetitions
        )
        if len(repetitions) >= (2 if count_varies else _MIN_CONFIDENT_REPEATS):
            merged = merge_all(run if period == 1 else repetitions, neighbours=True)
            if period > 1:
                members = (
                    _optional_if_all(member, run[i::period])
                    for i, member in enumerate(merged.body)
                )
                merged = merged._replace(body=tuple(members))
            return _optional_if_all(merged, run)._replace(repeated=True), len(run)
    return nodes[start], 1


def _collapse_repeats(nodes: Sequence[Node]) -> tuple[Node, ...]:
    if len(nodes) < 2:
        return tuple(nodes)
    # A CSS class identifies an element regardless of its children.
    signatures = [
        node.tag if node.tag.style else _tag_signature(node) for node in nodes
    ]
    collapsed: list[Node] = []
    start = 0
    while start < len(nodes):
        node, consumed = _find_repeat_at(nodes, signatures, start)
        if node.tag == GROUP:
            # Adjacent optional members are additional full or partial repetitions of the group.
            member_tags = set(map(_tag, node.body))
            before, after = (
                list(
                    takewhile(
                        lambda sibling: sibling.optional and sibling.tag in member_tags,
                        side,
                    )
                )
                for side in (reversed(collapsed), nodes[start + consumed :])
            )
            node = merge_all(
                [
                    node,
                    *_split_into_repetitions(node, before[::-1]),
                    *_split_into_repetitions(node, after),
                ],
                neighbours=True,
            )
            collapsed, consumed = collapsed[
                : len(collapsed) - len(before)
            ], consumed + len(after)
        collapsed.append(node)
        start += consumed
    return tuple(collapsed)
