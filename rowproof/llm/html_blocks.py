"""Parse an HTML page into leaf blocks: runs of visible text, each with its enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML tag categories: void elements, inline elements, and elements whose content is treated as hidden.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
IGNORED_TAGS = frozenset(
    "button datalist iframe noscript script select style svg template textarea title".split()
)
# Standard block-level tags. Unknown tags are treated as div to keep feature cardinality bounded.
BLOCK_LEVEL_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre search section summary table tbody "
    "td tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes. Every block-level tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Matches a tag, comment or declaration. As in browsers, an unterminated one extends to the end of the page. The
# pattern never abandons a partial match, so malformed pages parse in linear time, unlike with ``html.parser``.
MARKUP = re.compile(
    r"""<(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
SELF_CLOSING = re.compile(r"""(?:\A|["'\s])/\Z""")
RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE | re.ASCII)
    for tag in ("script", "style")
}
# Truncate to eight digits, which is already outside the Unicode range, because ``int`` raises on thousands of digits.
DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``name`` joins the values of its class, id, role and itemprop attributes."""

    tag: str
    name: str
    parent: int


@dataclass(slots=True)
class Block:
    text: str
    element: int
    linked_share: float


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the blocks in document order and the elements they reference by index; index 0 is the page root.

    Character references are decoded and whitespace is collapsed. One ``<br>`` is a space, while two in a
    row end the block. Missing end tags are tolerated, and unmatched ones are ignored.
    """
    parser = _BlockParser()
    parser.read(html)
    return parser.blocks, parser.elements


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.elements = [Element("page", "", 0)]
        # One entry per open tag: (tag, index of the block-level element holding its content, whether it is hidden).
        self.stack = [("page", 0, False)]
        self.open_tags = Counter()
        self.pieces: list[str] = []
        self.linked_length = 0
        self.after_break = False

    def read(self, html: str) -> None:
        position = 0
        while markup := MARKUP.search(html, position):
            self.add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["slash"]:
                self.end_tag(tag)
            elif tag:
                self.start_tag(tag, markup["attributes"])
                if SELF_CLOSING.search(markup["attributes"][-2:]):
                    self.end_tag(tag)
                elif tag in RAW_TEXT_END:
                    end_match = RAW_TEXT_END[tag].search(html, position)
                    position = end_match.start() if end_match else len(html)
        self.add_text(html[position:])
        self.end_block()

    def start_tag(self, tag: str, attribute_text: str) -> None:
        if tag == "hr" or (tag == "br" and self.after_break):
            self.end_block()
        elif tag == "br":
            self.pieces.append(" ")
            self.after_break = True
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE.findall(attribute_text)
        }
        is_hidden = (
            tag in IGNORED_TAGS
            or "hidden" in attributes
            or bool(HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        is_block = tag not in INLINE_TAGS and tag not in IGNORED_TAGS
        while is_block and (parent_tag := self.elements[self.stack[-1][1]].tag) in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            if any(self.open_tags[ignored_tag] for ignored_tag in IGNORED_TAGS):
                break
            self.end_tag(parent_tag)
        _, element_index, is_parent_hidden = self.stack[-1]
        if is_block and not is_parent_hidden:
            self.end_block()
            name = " ".join(filter(None, map(attributes.get, NAMING_ATTRIBUTES)))
            self.elements.append(
                Element(tag if tag in BLOCK_LEVEL_TAGS else "div", name, element_index)
            )
            element_index = len(self.elements) - 1
        self.stack.append((tag, element_index, is_parent_hidden or is_hidden))
        self.open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            if self.stack[-1][1] != self.stack[-2][1]:
                self.end_block()
            closed_tag = self.stack.pop()[0]
            self.open_tags[closed_tag] -= 1

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self.stack[-1][2]:
            text = unescape(DECIMAL_REFERENCE.sub(r"&#\1", raw_text))
            self.pieces.append(text)
            self.after_break &= text.isspace()
            if self.open_tags["a"]:
                self.linked_length += len(text.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(
                Block(text, self.stack[-1][1], min(self.linked_length / len(text), 1))
            )
        self.pieces, self.linked_length, self.after_break = [], 0, False
