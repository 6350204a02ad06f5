"""Parse possibly malformed HTML into a tree of block-level elements and their visible text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_128_digest

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that make up body text. They can appear in any number and order.
PROSE_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption".split()
)
LANDMARK_TAGS = {"article", "main"}
BOILERPLATE_TAGS = set("nav header footer aside form menu dialog search".split())
CONTAINER_TAGS = LANDMARK_TAGS | set(
    "section div center address details summary fieldset hgroup table tr td th".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
IGNORED_TAGS = set(
    "title script style noscript template svg canvas iframe object audio video"
    " button select textarea".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["p", *HEADINGS], HEADINGS),
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation"
    " newsletter notice popup promo related replies share sidebar sponsor sponsored".split()
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# As in a browser, elements nested deeper than this become siblings. No text is lost.
MAX_DEPTH = 100


class Block(NamedTuple):
    """The text between block-level tags, with whitespace collapsed to single spaces."""

    number: int
    text: str
    unlinked: int
    """Number of characters outside links."""
    digest: bytes
    """Hash of the text, used to compare pages without keeping their text in memory."""


@dataclass(slots=True)
class Element:
    tag: str
    name: str = ""
    """First CSS class, falling back to the id, with digits removed."""
    furniture: bool = False
    """Whether the markup identifies the element as boilerplate."""
    depth: int = 0
    blocks: list[Block] = field(default_factory=list)
    children: list["Element"] = field(default_factory=list)

    @property
    def is_prose(self) -> bool:
        """Whether the element is body text. Some sites use plain <div>s as paragraphs."""
        is_text_only = bool(self.blocks) and not self.children
        return self.tag in PROSE_TAGS or self.tag == "div" and is_text_only


def parse_page(html: str) -> Element:
    """Parse a page and return its root element. Character references are decoded."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, but they can make HTMLParser raise an error.
    builder.feed(html.removeprefix("\ufeff").replace("<![", "<!_["))
    builder.close()
    return builder.root


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    unseen: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Element("body")
        self._stack = [_OpenElement("", self.root, unseen=False, linked=False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_size = self._blocks = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self._stack[-1].element.tag
            ) == "p" or current_tag in tags_to_close:
                self.handle_endtag(current_tag)
        attributes = {name: value or "" for name, value in attrs}
        _, element, hidden, in_link = self._stack[-1]
        hidden = hidden or tag in IGNORED_TAGS or _is_hidden(attributes)
        if tag in BLOCK_TAGS:
            element = self._begin_element(tag, attributes)
        elif tag != "a" and not hidden:
            return
        self._stack.append(
            _OpenElement(tag, element, hidden, in_link or "href" in attributes)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._stack[-1].tag
            if closed_tag in BLOCK_TAGS:
                self._end_block()
            self._stack.pop()
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.unseen:
            self._parts.append(data)
            self._linked_size += len(data.strip()) if current.linked else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def _begin_element(self, tag: str, attributes: dict[str, str]) -> Element:
        self._end_block()
        name, has_keyword = _classify_attributes(
            *(attributes.get(key, "") for key in ("class", "id", "role"))
        )
        is_article_header = tag == "header" and any(
            map(self._open_tags.get, LANDMARK_TAGS)
        )
        parent = self._stack[-1].element
        if parent.depth == MAX_DEPTH:
            parent = next(
                entry.element
                for entry in self._stack
                if entry.element.depth == MAX_DEPTH - 1
            )
        is_boilerplate = (
            has_keyword or tag in BOILERPLATE_TAGS and not is_article_header
        )
        parent.children.append(Element(tag, name, is_boilerplate, parent.depth + 1))
        return parent.children[-1]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            unlinked_chars = max(len(text) - self._linked_size, 0)
            digest = xxh3_128_digest(text.encode(errors="surrogatepass"))
            self._stack[-1].element.blocks.append(
                Block(self._blocks, text, unlinked_chars, digest)
            )
            self._blocks += 1
        self._parts, self._linked_size = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


@lru_cache(maxsize=4096)
def _classify_attributes(classes: str, id_: str, role: str) -> tuple[str, bool]:
    """Return the element's name and whether its attributes contain a boilerplate keyword."""
    words = re.findall(r"[A-Z]?[a-z\d]+|[A-Z\d]+", f"{classes} {id_} {role}")
    name = re.sub(r"\d+", "", [*classes.split(), id_][0])
    return name, any(word.lower() in BOILERPLATE_KEYWORDS for word in words)
