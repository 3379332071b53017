"""Parse HTML into text lines, the input to the line-block distribution algorithm.

Each block tag is treated as if it were on its own line, so minified and indented pages produce the same lines. All
visible text is preserved. Lines that the markup identifies as boilerplate, such as menus and comments, are only
assigned to a ``BoilerplateRegion`` that lowers their weight.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import count
from typing import NamedTuple


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements grouped by their role in a page.
RAW_TEXT_TAGS = _words("script style title textarea iframe noscript noframes noembed")
VOID_TAGS = _words(
    "area base br col embed hr img input link meta param source track wbr"
)
CONTAINER_TAGS = _words(
    "html body main article div td th center header footer nav aside form dialog menu"
)
PARAGRAPH_TAGS = _words(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre address caption figcaption summary legend"
)
WRAPPER_TAGS = _words(
    "section hgroup blockquote figure details fieldset ul ol dl table thead tbody tfoot tr hr"
)
HEADING_TAGS = _words("h1 h2 h3 h4 h5 h6")
BOILERPLATE_TAGS = _words("nav aside footer dialog menu")
WIDGET_TAGS = _words("button select label svg canvas audio video object template")
BLOCK_TAGS = CONTAINER_TAGS | PARAGRAPH_TAGS | WRAPPER_TAGS

# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": _words("li"),
    "dt": _words("dt dd"),
    "dd": _words("dt dd"),
    "td": _words("td th tr"),
    "th": _words("td th tr"),
    "tr": _words("tr"),
}

# Tokens in class, id and role values: boilerplate indicators, ambiguous words that could also name an article
# section, filler words, and leading qualifiers that make the value describe something other than the element.
BOILERPLATE_WORDS = _words(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header masthead footer "
    "contentinfo copyright sidebar aside complementary related recommended trending share sharing social "
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo banner "
    "cookie cookies consent gdpr popup modal dialog newsletter subscribe signup login "
    "comment comments disqus reply replies"
)
AMBIGUOUS_WORDS = _words("alert discussion notice search")
FILLER_WORDS = _words(
    "area bar block body bottom box buttons container form inner item links list main panel posts section site slot "
    "text thread top unit widget wrap wrapper"
)
QUALIFIERS = _words("has with no is category tag layout")
ARTICLE_WORDS = _words("article post entry story content")

# Line weight multipliers for regions that are clearly boilerplate (PLAIN), mix a boilerplate token with other
# tokens (MIXED), or only have such a token in an id that may have been generated from a heading (DOUBTFUL).
PLAIN, MIXED, DOUBTFUL = 1 / 512, 1 / 8, 1 / 2
MIN_WEIGHT = 1e-100

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?][^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
_RAW_TEXT_TAG = {
    name: re.compile(rf"<(/?){name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD_CHARACTER = re.compile(r"\w")
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class ContainerSignature(NamedTuple):
    """Key shared by sibling containers that have the same role."""

    parent: int = -1
    tag: str = ""
    classes: str = ""


class BoilerplateRegion(NamedTuple):
    """A likely boilerplate element. ``weight`` is cumulative over ``outer`` and all other enclosing regions."""

    number: int = -1
    weight: float = 1.0
    outer: BoilerplateRegion | None = None


class Line(NamedTuple):
    """A text block with its container's ID and signature. ``length`` excludes link text."""

    text: str = ""
    length: float = 0
    container: int = 0
    kind: ContainerSignature = ContainerSignature()
    in_article: bool = False
    heading: str = ""
    box: BoilerplateRegion = BoilerplateRegion()

    @property
    def is_title(self) -> bool:
        return self.heading == "h1"


class _Element(NamedTuple):
    """An open element and the state its children inherit."""

    name: str
    block_depth: int = 0
    container: int = 0
    kind: ContainerSignature = ContainerSignature()
    in_article: bool = False
    in_link: bool = False
    is_unseen: bool = False
    box: BoilerplateRegion = BoilerplateRegion()


def _attribute_name_weight(name: str, is_slug: bool, in_article: bool) -> float:
    tokens = [token.lower() for token in _NAME_PART.findall(name)]
    matches = BOILERPLATE_WORDS.intersection(tokens) | AMBIGUOUS_WORDS.intersection(
        tokens
    )
    is_article_header = matches == {"header"} and (
        in_article or not ARTICLE_WORDS.isdisjoint(tokens)
    )
    if not matches or tokens[0] in QUALIFIERS or is_article_header:
        return 1.0
    if matches <= AMBIGUOUS_WORDS and (is_slug or in_article):
        return DOUBTFUL
    return (
        PLAIN
        if FILLER_WORDS.issuperset(set(tokens) - matches)
        else DOUBTFUL if is_slug else MIXED
    )


def _element_weight(tag: str, attributes: dict[str, str], in_article: bool) -> float:
    """Return an element's text weight based on its tag and attributes. Inline elements are never penalized."""
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return PLAIN
    weights = [MIXED if tag == "form" else 1.0]
    if attributes and tag in BLOCK_TAGS and tag not in ("html", "body", "main"):
        for key in (
            ("class", "role") if tag in PARAGRAPH_TAGS else ("class", "role", "id")
        ):
            is_slug = key == "id" and (in_article or tag == "section")
            weights += [
                _attribute_name_weight(name, is_slug, in_article)
                for name in attributes.get(key, "").split()
            ]
    return min(weights)


class _LayoutParser:
    """Linear-time layout parser for a single page that tolerates unclosed and unmatched tags."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element("")]
        self._open_names = Counter()
        self._box_numbers = count()
        self._parts: list[str] = []
        self._unlinked_parts: list[str] = []
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].is_unseen:
            text = (
                unescape(_LONG_NUMBER.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._parts.append(text)
            self._after_break &= text.isspace()
            if not self._open[-1].in_link:
                self._unlinked_parts.append(text)

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._line_break()
        elif tag in BLOCK_TAGS:
            while tag in IMPLICITLY_CLOSED_BY.get(self._block.name, ()):
                self.end(self._block.name)
            self._block_edge(tag)
        if tag in VOID_TAGS or (raw_attributes.endswith("/") and tag != "a"):
            return
        attributes = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        self._open.append(self._element(tag, attributes, self._open[-1]))
        self._open_names[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._block_edge(tag)
        closed_tag = None
        while self._open_names[tag] and closed_tag != tag:
            closed_tag = self._open.pop().name
            self._open_names[closed_tag] -= 1

    def end_line(self) -> None:
        """Flush buffered text as a line. A line of only links and separators has length 0, or 1 for a heading."""
        if text := " ".join("".join(self._parts).split()):
            elem = self._open[-1]
            heading = self._block.name if self._block.name in HEADING_TAGS else ""
            unlinked = " ".join("".join(self._unlinked_parts).split())
            length = (
                len(unlinked)
                if unlinked == text or _WORD_CHARACTER.search(unlinked)
                else int(bool(heading))
            )
            self.lines.append(
                Line(
                    text,
                    length,
                    elem.container,
                    elem.kind,
                    elem.in_article,
                    heading,
                    elem.box,
                )
            )
        self._parts, self._unlinked_parts = [], []

    @property
    def _block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def _element(
        self, tag: str, attributes: dict[str, str], parent: _Element
    ) -> _Element:
        container = parent.container
        signature = parent.kind
        in_article = parent.in_article
        if tag == "article" or (tag in CONTAINER_TAGS and not in_article):
            container = len(self.lines)
            signature = ContainerSignature(
                parent.container, tag, attributes.get("class", "")
            )
            in_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        region = BoilerplateRegion() if tag == "main" else parent.box
        weight = _element_weight(tag, attributes, parent.in_article)
        cumulative_weight = max(region.weight * weight, MIN_WEIGHT)
        if weight == DOUBTFUL:
            region = region._replace(weight=cumulative_weight)
        elif weight < 1 and not self._open_names["pre"]:
            region = BoilerplateRegion(
                next(self._box_numbers), cumulative_weight, region
            )
        is_hidden = "hidden" in attributes or bool(
            _INVISIBLE.search(attributes.get("style", ""))
        )
        return _Element(
            tag,
            len(self._open) if tag in BLOCK_TAGS else parent.block_depth,
            container,
            signature,
            in_article,
            parent.in_link or (tag == "a" and "href" in attributes),
            parent.is_unseen or is_hidden or tag in WIDGET_TAGS,
            region,
        )

    def _block_edge(self, tag: str) -> None:
        """End the line at a block boundary and add blank lines, except for wrappers and tags inside an article."""
        self.end_line()
        if tag == "article":
            self.lines += [Line(), Line()]
        elif tag not in WRAPPER_TAGS and not self._open[-1].in_article:
            self.lines.append(Line())

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and a second consecutive one as the end of the block."""
        if self._after_break:
            self.end_line()
        self.add_text(" ")
        self._after_break = True


def extract_lines(html: str) -> list[Line]:
    """Parse a full HTML page into lines, decoding character references and collapsing whitespace."""
    parser, position = _LayoutParser(), 0
    while markup := _MARKUP.search(html, position):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag in RAW_TEXT_TAGS:
            # Raw text elements can only self-close in XHTML, in which case no end tag follows.
            if (
                not attributes.endswith("/")
                or _RAW_TEXT_TAG[tag].search(html, position)[1]
            ):
                position = _RAW_TEXT_END[tag].search(html, position).start()
        elif tag:
            parser.start(tag, attributes)
    parser.add_text(html[position:])
    parser.end_line()
    return parser.lines
