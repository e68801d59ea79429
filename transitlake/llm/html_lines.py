"""Parse HTML with the standard library parser into one line per text block, with tag counts."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Standard HTML tags, grouped by their role in content extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noembed noframes noscript object script select style svg template
    textarea title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
_IMPLIED_END_TAGS = {
    "a": ["a"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "li": ["li"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}

# ARIA roles and class/id keywords that typically mark the boilerplate around an article.
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disclaimer footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sidebar social sponsor
    sponsored subscribe widget""".split()
)
_ARTICLE_NAMES = frozenset(
    "article article-body article-content entry-content main-content post-body post-content".split()
)
_STATE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# The parser fails on character references with thousands of digits. Code points have under nine.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with state inherited from its ancestors and its line range [first, end).

    `suspect` is the innermost form or element with a boilerplate-like class or id, `article` is the
    element marked as main content, and `container` is the innermost one that can hold a region.
    """

    tag: str
    parent: "Element | None" = None
    classes: str | None = None
    is_invisible: bool = False
    is_furniture: bool = False
    is_link: bool = False
    in_article_header: bool = False
    suspect: "Element | None" = None
    article: "Element | None" = None
    container: "Element | None" = None
    first: int = 0
    end: int = 0


@dataclass(slots=True)
class Line:
    """A text block, with its non-link character count and the tag count since the previous line."""

    text: str
    plain_characters: int
    tags: int
    element: Element

    @property
    def is_heading(self) -> bool:
        return self.element.tag in _HEADING_TAGS


def parse_lines(html: str) -> list[Line]:
    """Return the visible lines of a page, tolerating malformed markup."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    """Streaming parser that tracks only the open elements and the current line's text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("")
        root.container = root
        self.lines: list[Line] = []
        self._open = [root]
        self._open_tags = Counter()
        self._block = root
        self._pieces, self._linked, self._tags = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._close("p")
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1].tag)
        self._tags += 1
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(
                _build_element(tag, dict(attrs), self._open[-1], len(self.lines))
            )
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._block = self._open[-1]

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._close(tag)
        elif (
            tag in _INVISIBLE_TAGS
            or tag == "a"
            or self._open[-1].tag not in _BLOCK_TAGS
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        is_inline_boilerplate = current.suspect is not self._block.suspect
        if not (current.is_invisible or is_inline_boilerplate):
            self._pieces.append(data)
            self._linked += len(data.strip()) if current.is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do, because the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        depth = self._open_tags[tag]
        while depth and self._open_tags[tag] == depth:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_line()
            element = self._open.pop()
            element.end = len(self.lines)
            self._open_tags[element.tag] -= 1
            if element is self._block:
                self._block = self._open[-1]

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                non_link_chars = max(len(text) - self._linked, 0)
                self.lines.append(
                    Line(text, non_link_chars, max(self._tags, 1), self._block)
                )
                self._tags = 0
            self._pieces, self._linked = [], 0


def _build_element(
    tag: str, attrs: dict[str, str | None], parent: Element, first_line: int
) -> Element:
    element = Element(
        tag,
        parent,
        attrs.get("class"),
        is_invisible=parent.is_invisible or tag in _INVISIBLE_TAGS,
        is_link=parent.is_link or (tag == "a" and "href" in attrs),
        first=first_line,
    )
    is_article = tag in ("article", "main")
    maybe_boilerplate = tag == "form"
    is_boilerplate = tag in _BOILERPLATE_TAGS
    is_header = tag == "header"
    if attrs and tag not in ("html", "body"):
        role = attrs.get("role")
        style = attrs.get("style")
        element.is_invisible |= "hidden" in attrs or bool(
            style and _HIDDEN_STYLE.search(style)
        )
        is_boilerplate |= role in _BOILERPLATE_ROLES
        is_article |= role == "main" or attrs.get("itemprop") == "articleBody"
        # Ignore heading ids: they repeat the heading text and do not indicate the element's role.
        names = (attrs.get("class"), None if tag in _HEADING_TAGS else attrs.get("id"))
        for name in " ".join(filter(None, names)).lower().split():
            is_article |= name in _ARTICLE_NAMES
            if not name.startswith(_STATE_PREFIXES):
                words = re.split(r"[^a-z]+", name)
                maybe_boilerplate |= not _BOILERPLATE_KEYWORDS.isdisjoint(words)
                is_header |= "header" in words

    is_article_header = is_header and parent.article is not None
    element.in_article_header = parent.in_article_header or is_article_header
    element.is_furniture = parent.is_furniture or (
        is_boilerplate and not is_article_header
    )
    element.suspect = (
        element if maybe_boilerplate and not is_article_header else parent.suspect
    )
    is_article_part = (
        tag != "article" and parent.article is not None and parent.article.tag != "main"
    )
    element.article = element if is_article and not is_article_part else parent.article
    element.container = element if tag in _CONTAINER_TAGS else parent.container
    return element
