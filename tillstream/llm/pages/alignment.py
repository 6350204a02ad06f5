"""Wrapper induction: align the DOM trees of a site's pages into one template of shared slots."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from tillstream.llm.pages.dom import Block, Element

# Above MAX_EQUAL_SIBLINGS, siblings with the same label are treated as a list of records. Above
# MAX_SIBLINGS groups, siblings are regrouped by label with the name ignored. This bounds the cost
# of matching without dropping any text.
MAX_EQUAL_SIBLINGS = 8
MAX_SIBLINGS = 64


class Label(NamedTuple):
    """A node's match key. Two nodes can be aligned only if their labels are equal."""

    tag: str
    furniture: bool = False
    prose: bool = False
    name: str = ""

    @classmethod
    def of(cls, element: Element) -> "Label":
        return cls(element.tag, element.furniture, element.is_prose, element.name)


@dataclass(slots=True, eq=False)
class Slot:
    """A wrapper node, representing the same position across pages."""

    label: Label
    children: list["Slot"] = field(default_factory=list)
    digests: set[bytes] = field(default_factory=set)
    pages: int = 0
    variety: float = 0
    """Non-link characters per record, summed over all pages, counting each distinct text once."""


@dataclass(slots=True, eq=False)
class Node:
    """A page node: a single element, or repeated elements at one position, such as paragraphs."""

    label: Label
    records: int
    """The repeat count of this node if it is a container, otherwise of its enclosing container."""
    blocks: list[Block]
    children: list["Node"]
    slot: Slot | None = None

    @property
    def tag(self) -> str:
        return self.label.tag

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


def collapse_elements(elements: list[Element], num_records: int = 1) -> Node:
    """Collapse elements at one position into a node, so that articles have a similar tree shape."""
    child_groups = defaultdict(list)
    for element in filter(lambda parent: parent.children, elements):
        labels = list(map(Label.of, element.children))
        label_counts = Counter(labels)
        next_index = Counter()
        for child, label in zip(element.children, labels):
            child_groups[label, next_index[label]].append(child)
            if not label.prose and label_counts[label] <= MAX_EQUAL_SIBLINGS:
                next_index[label] += 1
    if len(child_groups) > MAX_SIBLINGS:
        original_groups, child_groups = child_groups, defaultdict(list)
        for (label, _), children in original_groups.items():
            child_groups[label._replace(name="")] += children
    label = Label.of(elements[0])
    num_records = num_records if label.prose else len(elements)
    blocks = [block for element in elements for block in element.blocks]
    children = [
        collapse_elements(group, num_records) for group in child_groups.values()
    ]
    return Node(label, num_records, blocks, children)


def align(page: Node, wrapper: Slot) -> None:
    """Assign a slot to every node of a page, adding new slots to the wrapper for unmatched nodes."""
    _merge_into_wrapper(page, wrapper, match_trees(page, wrapper)[1])


def match_trees(node: Node, slot: Slot) -> tuple[int, tuple]:
    """Return the weight and pairs of the best top-down matching that preserves sibling order.

    Implements simple tree matching (Yang, "Identifying syntactic differences between two programs",
    1991). A pair has weight 1, or 2 if the node's first text block was already seen in the slot.
    Pairs are nested tuples of (child node, child slot, child pairs).
    """
    row = [(0, ())] * (len(slot.children) + 1)
    for child in node.children:
        prev_row, row, label = row, [(0, ())], child.label
        for column, child_slot in enumerate(slot.children):
            best = (
                row[-1]
                if row[-1][0] >= prev_row[column + 1][0]
                else prev_row[column + 1]
            )
            if child_slot.label == label:
                weight, pairs = match_trees(child, child_slot)
                if prev_row[column][0] + weight > best[0]:
                    best = prev_row[column][0] + weight, (
                        *prev_row[column][1],
                        (child, child_slot, pairs),
                    )
            row.append(best)
    has_seen_text = bool(node.blocks) and node.blocks[0].digest in slot.digests
    return row[-1][0] + 1 + has_seen_text, row[-1][1]


def _merge_into_wrapper(node: Node, slot: Slot, pairs: tuple) -> None:
    node.slot = slot
    slot.pages += 1
    for block in node.blocks:
        if block.digest not in slot.digests:
            slot.digests.add(block.digest)
            slot.variety += block.unlinked / node.records
    matches = {
        child: (child_slot, child_pairs) for child, child_slot, child_pairs in pairs
    }
    position = 0
    for child in node.children:
        child_slot, child_pairs = matches.get(child) or (Slot(child.label), ())
        if child not in matches:
            slot.children.insert(position, child_slot)
        position = slot.children.index(child_slot, position) + 1
        _merge_into_wrapper(child, child_slot, child_pairs)
