"""Parse HTML into blocks of visible text, annotated with structural metadata from the markup."""

from __future__ import annotations

import functools
import operator
import pickle
import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

import xxhash

# Elements that start a new text block.
_BLOCK_TAGS = set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements, which have no content or end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the visible text.
_HIDDEN_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Words allowed alongside boilerplate keywords in a class or id. A name with any other word, such as
# "related-work" or "has-sidebar", may describe a topic or a state and is not treated as boilerplate.
_LAYOUT_WORDS = set(
    """area articles bar block bottom box button buttons col column container content global inner
    item items left link links list main outer page panel post posts primary reader right secondary
    section site slot stories top unit user wrap wrapper""".split()
)
# Classes and ids on these elements describe the table rather than the page layout.
_TABLE_PART_TAGS = set("caption tbody tfoot th thead tr".split())
# Matches a comment, declaration or tag (capturing slash, name and attributes), even if truncated.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Every attribute that affects classification has one of these substrings in its name.
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|itemprop", re.IGNORECASE)
# These elements contain raw text: nothing is parsed as markup until their end tag.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element that spans ``page.blocks[first:last]``.

    ``slot`` is a hash of its path of tags and classes, shared by pages with the same template.
    """

    tag: str
    parent: Element | None
    slot: int
    kind: str | None
    first: int
    last: int = 0
    has_headline: bool = False
    is_furniture: bool = False
    chars: int = 0
    has_section: bool = False
    has_main: bool = False


@dataclass(slots=True)
class Block:
    element: Element
    text: str
    is_mostly_links: bool


@dataclass(slots=True)
class Page:
    elements: list[Element]
    blocks: list[Block]

    def outline(self) -> bytes:
        """Serialize the page without its text, as flat lists that reference elements by index."""
        indices = {element: index for index, element in enumerate(self.elements)}
        elements = [
            (e.tag, indices.get(e.parent), *_get_outline_fields(e))
            for e in self.elements
        ]
        blocks = [
            (indices[block.element], block.is_mostly_links) for block in self.blocks
        ]
        return pickle.dumps((elements, blocks))

    @classmethod
    def from_outline(cls, outline: bytes, texts: list[str]) -> Page:
        flat_elements, flat_blocks = pickle.loads(outline)
        elements: list[Element] = []
        for tag, parent, *fields in flat_elements:
            elements.append(
                Element(tag, None if parent is None else elements[parent], *fields)
            )
        blocks = [
            Block(elements[i], text, mostly_links)
            for (i, mostly_links), text in zip(flat_blocks, texts)
        ]
        return cls(elements, blocks)


# The omitted fields are only needed to mark boilerplate.
_get_outline_fields = operator.attrgetter(
    "slot", "kind", "first", "last", "has_headline", "is_furniture"
)


def stable_hash(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash that is deterministic across processes."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def parse_page(html: str) -> Page:
    """Parse HTML, decoding entities and collapsing whitespace. Malformed markup never raises."""
    parser, pos = _BlockParser(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if pos < match.start():
            parser.handle_data(html[pos : match.start()])
        (slash, tag, attributes), pos = match.groups(), match.end()
        if slash:
            parser.handle_endtag(tag.lower())
        elif tag:
            parser.handle_starttag(tag := tag.lower(), attributes)
            if attributes.endswith(("'/", '"/', " /")) or attributes == "/":
                parser.handle_endtag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    parser.handle_data(html[pos:])
    parser.close()
    _mark_boilerplate(parser.page.elements)
    return parser.page


class _BlockParser:
    def __init__(self):
        self._element = Element("body", None, stable_hash("body"), None, 0)
        self.page = Page([self._element], [])
        # Open block, link, code and hidden elements, as (tag, category) pairs.
        self._stack: list[tuple[str, str]] = []
        self._open: dict[str, int] = defaultdict(int)
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in _BLOCK_TAGS and not self._open["#unseen"]:
            while (
                self._element.tag == "p"
                or self._element.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self._element.tag)
        name, kind, is_hidden = _classify_tag(
            tag, attributes if _RELEVANT_ATTRIBUTE_PATTERN.search(attributes) else ""
        )
        if kind == FURNITURE and self._names_describe_content(tag):
            kind = None
        is_inline = tag not in _BLOCK_TAGS and kind not in (ARTICLE, MAIN)
        if self._open["#unseen"] or is_hidden or (is_inline and kind == FURNITURE):
            self._push(tag, "#unseen")
        elif not is_inline:
            self._end_block()
            parent = self._element
            first_block = len(self.page.blocks)
            self._element = Element(
                tag, parent, stable_hash(name, parent.slot), kind, first_block
            )
            self.page.elements.append(self._element)
            self._push(tag, "#block")
        elif tag == "a":
            self._push(tag, "#link")
        elif tag == "code":
            self._push(tag, "#code")

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open["#unseen"]:
            self._parts.append(data := unescape(data))
            self._link_chars += len(data.strip()) if self._open["#link"] else 0

    def close(self) -> None:
        while self._stack:
            self._pop()
        self._end_block()
        self._element.last = len(self.page.blocks)

    def _names_describe_content(self, tag: str) -> bool:
        """Return whether a name like "comment" or "header" belongs to a code sample or table."""
        in_table = tag in _TABLE_PART_TAGS or tag == "td" and self._open["article"]
        return bool(in_table or self._open["pre"] or self._open["code"])

    def _push(self, tag: str, category: str) -> None:
        self._stack.append((tag, category))
        self._open[tag] += 1
        self._open[category] += 1

    def _pop(self) -> str:
        tag, category = self._stack.pop()
        self._open[tag] -= 1
        self._open[category] -= 1
        if category == "#block":
            self._end_block()
            child, self._element = self._element, self._element.parent
            child.last = len(self.page.blocks)
            self._element.chars += child.chars
            self._element.has_headline |= child.has_headline or tag == "h1"
            self._element.has_section |= child.has_section or tag in (
                "article",
                "h2",
                "h3",
            )
            self._element.has_main |= child.has_main or child.kind == MAIN
        return tag

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            self.page.blocks.append(
                Block(self._element, text, 2 * self._link_chars > len(text))
            )
            self._element.chars += len(text)
        self._parts, self._link_chars = [], 0


@functools.lru_cache(maxsize=1024)
def _classify_tag(tag: str, attributes: str) -> tuple[str, str | None, bool]:
    """Return a start tag's path segment, its kind, and whether its content is hidden."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = attrs.get("class", "")
    role = attrs.get("role", "").lower()
    # Ignore heading ids, which are usually generated from the heading text.
    names = classes.split() + (
        [] if re.fullmatch(r"h\d", tag) else [attrs.get("id", "")]
    )

    kind = None
    if tag == "main" or role == "main":
        kind = MAIN
    elif (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or any(map(_is_boilerplate_name, names))
    ):
        kind = FURNITURE
    elif (
        tag == "article" or role == "article" or attrs.get("itemprop") == "articleBody"
    ):
        kind = ARTICLE
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    return f"{tag}.{re.sub(r'[0-9]{3,}', '', classes)}", kind, is_hidden


def _is_boilerplate_name(name: str) -> bool:
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} - _LAYOUT_WORDS
    return bool(words) and words <= _BOILERPLATE_WORDS


def _mark_boilerplate(elements: list[Element]) -> None:
    """Flag boilerplate and its descendants, exempting non-header wrappers of the main content."""
    for element in elements[1:]:
        has_title = (
            element.has_headline or element.tag == "form" and element.has_section
        )
        wraps_main = (
            element.has_main or has_title and 2 * element.chars > elements[0].chars
        )
        is_boilerplate = element.kind == FURNITURE and not (
            wraps_main and element.tag != "header"
        )
        element.is_furniture = element.parent.is_furniture or is_boilerplate
