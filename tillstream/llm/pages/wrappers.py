"""Wrapper induction: separate content from template by comparing pages from the same site.

After alignment, the article is the container whose slots have the most distinct text. Within it,
text that is constant across articles is treated as template. Elements marked up as menus or ads
are also removed, since they can differ on every page and markup is the only signal available for
a single page.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

from tillstream.llm.pages.alignment import Label, Node, Slot, align, collapse_elements
from tillstream.llm.pages.dom import HEADINGS, LANDMARK_TAGS, Block, parse_page
from tillstream.llm.pages.spool import Spool

# Multiplier on the variety score of content inside <article> or <main>, or next to an <h1>.
LANDMARK_WEIGHT = 5
# Minimum variety, relative to the body, to keep a same-label sibling or a text-only child <div>.
CONTINUATION_RATIO = 0.25
# Minimum fraction and number of articles a block in a varying slot must appear in to be template.
CONSTANT_SHARE, CONSTANT_ARTICLES = 0.8, 4


def extract_texts(pages: Iterable[str]) -> list[str]:
    """Return the main text of each page, using a wrapper induced from all the pages."""
    return list(iter_main_texts(pages))


def iter_main_texts(pages: Iterable[str]) -> Iterator[str]:
    """Generator version of `extract_texts`, for pages that may not all fit in memory."""
    wrapper, trees = Slot(Label("body")), Spool()
    for html in pages:
        tree = collapse_elements([parse_page(html)])
        align(tree, wrapper)
        _drop_boilerplate(tree, _tree_text_length(tree))
        trees.append(tree, len(html))

    def iter_body_paths() -> Iterator[list[Node]]:
        return (_find_body_path(tree)[1] for tree in trees)

    template = _Template(_deduplicate_pages(iter_body_paths()))
    for path in iter_body_paths():
        blocks = [
            block
            for node in _select_article_nodes(path)
            for block in template.content_of(node)
        ]
        yield "\n\n".join(block.text for block in sorted(blocks))


class _Template:
    """The slots and blocks that recur on pages with different articles."""

    def __init__(self, trees: Iterable[Node]):
        counts_by_slot = defaultdict(Counter)
        for node in (node for tree in trees for node in tree.walk() if node.blocks):
            counts_by_slot[node.slot][
                frozenset(block.digest for block in node.blocks)
            ] += 1
        self._slots, self._blocks = set(), set()
        for slot, content_counts in counts_by_slot.items():
            # Treat a slot that rotates through a few texts, such as an ad, as constant.
            num_recurring = sum(count for count in content_counts.values() if count > 1)
            if 2 * num_recurring > content_counts.total() and slot.label.tag != "h1":
                self._slots.add(slot)
            min_count = max(CONSTANT_SHARE * content_counts.total(), CONSTANT_ARTICLES)
            digest_counts = Counter(
                digest for digests in content_counts.elements() for digest in digests
            )
            self._blocks |= {
                (slot, digest)
                for digest, count in digest_counts.items()
                if count >= min_count
            }

    def content_of(self, node: Node) -> list[Block]:
        if node.slot in self._slots:
            return []
        blocks = [
            block
            for block in node.blocks
            if (node.slot, block.digest) not in self._blocks
        ]
        is_menu = 2 * sum(block.unlinked for block in blocks) < _blocks_text_length(
            blocks
        )
        return [] if is_menu and node.tag not in {"p", *HEADINGS} else blocks


def _drop_boilerplate(node: Node, page_length: int) -> None:
    """Prune boilerplate nodes in place, unless they enclose the main content, as some forms do."""

    def wraps_content(child: Node) -> bool:
        prose_tags = {
            descendant.tag for descendant in child.walk() if descendant.label.prose
        }
        is_candidate = (
            child.tag in {"div", "form", *LANDMARK_TAGS}
            or 2 * _tree_text_length(child) > page_length
        )
        return (
            is_candidate
            and prose_tags > {"h1"}
            or any(descendant.tag == "main" for descendant in child.walk())
        )

    node.children = [
        child
        for child in node.children
        if not child.label.furniture or wraps_content(child)
    ]
    for child in node.children:
        _drop_boilerplate(child, page_length)


def _find_body_path(node: Node, weight: int = 1) -> tuple[float, list[Node]]:
    """Find the container with the highest weighted prose variety and return its score and path."""
    if node.tag in LANDMARK_TAGS or any(child.tag == "h1" for child in node.children):
        weight *= LANDMARK_WEIGHT
    best_score = weight * _prose_variety(node.slot)
    best_path = []
    for child in node.children:
        child_score, child_path = _find_body_path(child, weight)
        if child_score > best_score:
            best_score, best_path = child_score, child_path
    return best_score, [node, *best_path]


def _prose_variety(slot: Slot) -> float:
    prose_children = (child for child in slot.children if child.label.prose)
    return slot.variety + sum(map(_prose_variety, prose_children))


def _select_article_nodes(path: list[Node]) -> list[Node]:
    """Return the nodes of the enclosing <article>, or else the body, its continuations and title."""
    for node in reversed(path):
        if node.tag == "article":
            return list(node.walk())
    body = path[-1]

    def has_enough_variety(node: Node) -> bool:
        node_variety, body_variety = (
            _prose_variety(n.slot) / n.slot.pages for n in (node, body)
        )
        return node_variety >= CONTINUATION_RATIO * body_variety

    sections = [body]
    if len(path) > 1 and (body.label.name or body.tag == "section"):
        matching_siblings = (
            node for node in path[-2].children if node.label == body.label
        )
        sections = list(filter(has_enough_variety, matching_siblings))
    text_divs = [
        node for node in body.children if node.tag == "div" and node.label.prose
    ]
    excluded_divs = {div for div in text_divs if not has_enough_variety(div)}
    nodes = [
        node
        for section in sections
        for node in section.walk()
        if node not in excluded_divs
    ]
    if any(node.tag == "h1" for node in nodes):
        return nodes
    page_nodes = list(path[0].walk())
    titles = [
        node for node in page_nodes[: page_nodes.index(sections[0])] if node.tag == "h1"
    ]
    return titles[-1:] + nodes


def _deduplicate_pages(paths: Iterable[list[Node]]) -> Iterator[Node]:
    """Yield page trees, skipping near-duplicate bodies so they are not mistaken for template."""
    seen_bodies = []
    for path in paths:
        lengths = {
            block.digest: len(block.text)
            for node in path[-1].walk()
            for block in node.blocks
        }
        digests, total_length = set(lengths), sum(lengths.values())
        if not any(
            2 * sum(map(lengths.get, digests & seen)) > total_length
            for seen in seen_bodies
        ):
            seen_bodies.append(digests)
            yield path[0]


def _tree_text_length(tree: Node) -> int:
    return sum(_blocks_text_length(node.blocks) for node in tree.walk())


def _blocks_text_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)
