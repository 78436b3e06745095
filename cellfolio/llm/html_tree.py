"""Parse HTML into elements and text, tolerating malformed markup and arbitrarily deep nesting."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Block-level tags: containers group other blocks, and paragraph tags hold one block of text.
CONTAINER_TAGS = frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header "
    "hgroup main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption hr legend li p pre summary".split()
)

_BLOCK_TAGS = CONTAINER_TAGS | PARAGRAPH_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps elements with an optional end tag to the open elements their start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Boilerplate is detected by tag, by ARIA role, and by keywords in a class or id.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies copyright disclaimer disqus footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pagination paywall popup "
    "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Classes such as "has-sidebar" or "tag-cookies" are modifiers and do not give the element's role.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{99,};?")
_TAG_START_PATTERN = re.compile(r"<[A-Za-z/!?]|\Z")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element with the subtree statistics used to compute text density."""

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    classes: str = ""
    is_furniture: bool = False
    is_hidden: bool = False
    in_link: bool = False
    in_article: bool = False
    has_headline: bool = False
    has_main: bool = False
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


class Page(HTMLParser):
    """A parsed HTML page.

    Attributes:
        elements: elements in document order (parents before children), starting with the body.
        pieces: visible (element, text) pairs in document order; None marks a block boundary.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("body")]
        self.pieces: list[tuple[Element, str] | None] = []
        self._open = [self.elements[0]]
        self._open_blocks = ["body"]
        self._open_tags = Counter()
        self._after_line_break = False
        self.feed(_repair_html(html))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            while (
                block := self._open_blocks[-1]
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
            self.pieces.append(None)
        elif tag == "br":
            self.pieces.append(
                None if self._after_line_break else (self._open[-1], " ")
            )
            self._after_line_break = True
        if tag not in _VOID_TAGS:
            # Syntax-highlighting classes such as "comment" must not be treated as boilerplate.
            is_code = tag == "span" and (
                self._open_tags["pre"] or self._open_tags["code"]
            )
            attributes = {} if is_code else {name: value or "" for name, value in attrs}
            self._enter(_build_element(tag, attributes, self._open[-1]))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._open_blocks[-1] in HEADING_TAGS:
            tag = self._open_blocks[-1]
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_hidden:
            self.pieces.append((element, data))
            if length := len(data.strip()):
                element.own_chars += length
                self._after_line_break = False

    def _enter(self, element: Element) -> None:
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[element.tag] += 1
        if element.tag in _BLOCK_TAGS:
            self._open_blocks.append(element.tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self._open_blocks.pop()
                self.pieces.append(None)


def _repair_html(html: str) -> str:
    """Remove or rewrite markup that the parser would reject or take quadratic time to parse.

    This covers overlong character references, marked sections, and unclosed comments and tags.
    """
    head, separator, tail = _OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html).rpartition(
        "-->"
    )
    html = (head + separator + tail.replace("<!--", "<! --")).replace("<![", "<! [")
    return html[: _TAG_START_PATTERN.search(html, html.rfind(">") + 1).start()]


def _build_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    is_main = "main" in (tag, attributes.get("role"))
    return Element(
        tag,
        parent,
        classes=attributes.get("class", ""),
        is_furniture=_is_boilerplate(tag, attributes, parent.in_article),
        is_hidden=parent.is_hidden or is_hidden or tag in _INVISIBLE_TAGS,
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        in_article=parent.in_article or is_main or tag == "article",
        has_headline=tag == "h1",
        has_main=is_main,
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    # Ignore heading ids, which are generated from the heading text.
    element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
    words = {tag} & {"header"}
    for name in f"{element_id} {attributes.get('class', '')}".split():
        name_words = {word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)}
        if not name_words & _MODIFIER_WORDS:
            words |= name_words
    is_page_header = "header" in words and not in_article and not words & _ARTICLE_WORDS
    return is_page_header or bool(words & _BOILERPLATE_WORDS)
