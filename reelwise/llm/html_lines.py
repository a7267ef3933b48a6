"""Parse HTML into block-level text lines, each labelled with the page zone it belongs to."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

PLAIN = "plain"
ARTICLE = "article"
PROSE = "prose"
FURNITURE = "furniture"
HIDDEN = "hidden"

# HTML elements grouped by how they render.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp script small span strike strong style sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "iframe noscript script select style svg template textarea title".split()
)
_PROSE_TAGS = set("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
# Elements, ARIA roles and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside button dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu nav navbar "
    "navigation newsletter notice popup promo related share sidebar sponsor sponsored".split()
)
# Class names with these prefixes describe a state or a topic, e.g. has-sidebar, tag-cookies.
_MODIFIER_PREFIXES = set("category has is no tag with without".split())
_NAME_TOKEN_PATTERN = re.compile("[a-z]+")
# Truncate long numeric character references: Python rejects integers with thousands of digits,
# and eight digits are already outside the Unicode range.
_LONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Elements whose end tag may be omitted before a sibling.
_OPTIONAL_END_TAGS = set("dd dt li option p td th tr".split())


class Line(NamedTuple):
    """A block's whitespace-normalised text and its zone."""

    text: str
    zone: str


def extract_text_lines(html: str | None) -> list[Line]:
    """Return the visible lines in document order, tolerating unclosed and unmatched tags.

    A line's zone is ``FURNITURE`` inside boilerplate such as menus and adverts, ``PROSE`` in a
    paragraph or heading of content marked up as an article, ``ARTICLE`` elsewhere in that content,
    and ``PLAIN`` otherwise.
    """
    parser = _LineParser()
    # Browsers read "<![" as the start of a comment; some versions of the parser reject it.
    sanitised_html = (html or "").replace("<![", "<! [")
    parser.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", sanitised_html))
    parser.close()
    parser.end_line()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._pieces: list[str] = []
        self._open = [("", PLAIN)]
        self._n_open: Counter[str] = Counter()

    def handle_starttag(self, tag, attrs):
        current_tag = self._open[-1][0]
        ends_paragraph = (
            current_tag == "p" and tag not in _INLINE_TAGS and tag not in _VOID_TAGS
        )
        if ends_paragraph or (tag == current_tag and tag in _OPTIONAL_END_TAGS):
            self.handle_endtag(current_tag)
        parent_zone = self._open[-1][1]
        zone = (
            parent_zone
            if tag in _VOID_TAGS
            else _classify_zone(tag, dict(attrs), parent_zone)
        )
        if _breaks_line(tag, zone, parent_zone):
            self.end_line()
        if tag not in _VOID_TAGS:
            self._open.append((tag, zone))
            self._n_open[tag] += 1

    def handle_endtag(self, tag):
        if tag not in _INLINE_TAGS:
            self.end_line()
        target_depth = self._n_open[tag] - 1
        while self._n_open[tag] > target_depth >= 0:
            current_tag, zone = self._open[-1]
            if _breaks_line(current_tag, zone, self._open[-2][1]):
                self.end_line()
            self._open.pop()
            self._n_open[current_tag] -= 1

    def handle_data(self, data):
        if self._open[-1][1] != HIDDEN:
            self._pieces.append(data)

    def end_line(self):
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append(Line(text, self._open[-1][1]))
            self._pieces.clear()


def _breaks_line(tag: str, zone: str, parent_zone: str) -> bool:
    return zone != HIDDEN and (tag not in _INLINE_TAGS or zone != parent_zone)


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: str
) -> str:
    if parent_zone == HIDDEN or tag in _HIDDEN_TAGS or "hidden" in attributes:
        return HIDDEN
    if tag == "main" or attributes.get("role") == "main":
        return ARTICLE
    if parent_zone == FURNITURE or tag in _BOILERPLATE_TAGS:
        return FURNITURE
    tokens = (
        _extract_attribute_tokens(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    # A header inside an article holds its title, so it is not boilerplate.
    if tokens & _BOILERPLATE_KEYWORDS or (
        parent_zone == PLAIN and (tag == "header" or "header" in tokens)
    ):
        return FURNITURE
    if tag == "article":
        return ARTICLE
    return PROSE if parent_zone == ARTICLE and tag in _PROSE_TAGS else parent_zone


def _extract_attribute_tokens(attributes: dict[str, str | None]) -> set[str]:
    labels = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    tokenised = (_NAME_TOKEN_PATTERN.findall(label) for label in labels.lower().split())
    return {
        token
        for tokens in tokenised
        for token in tokens
        if tokens[0] not in _MODIFIER_PREFIXES
    }
