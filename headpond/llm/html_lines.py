"""Extract a page's text as lines, removing the parts that its markup identifies as boilerplate.

Elements such as ``nav`` are always boilerplate. A class like "sidebar", or a form, is only a hint, since layouts
also wrap whole articles in those. Text under such a marker is dropped unless the marker encloses the main content.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t-\r ]{2,}|[\t-\r]")

# HTML element categories: raw text (content is not markup), void (no content) and block (starts a new line).
RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
# For each start tag, the open sibling elements that it implicitly closes.
SIBLING_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements, ARIA roles, and words in a class or id that indicate boilerplate.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = set(
    "alert banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar""".split()
)
# Generic layout words that do not describe an element's content, as in "comment-list" or "sidebar-wrap".
CONTAINER_WORDS = set(
    "area bar block body box buttons container links list posts section widget wrap wrapper".split()
)
# Class name prefixes that describe a state or a topic, as in "has-sidebar" or "category-social".
MODIFIER_WORDS = set("category has no tag with without".split())
# Words that identify a header as part of the article, as in "entry-header".
ARTICLE_WORDS = set("article entry post story".split())

_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
PAGE, MAIN, ARTICLE = range(3)
MENU_LINK_RATIO = 0.8
# How many times as much text it takes to outweigh one main-content signal.
CONTENT_SIGNAL_WEIGHT = 8


class Line(NamedTuple):
    """A block of text, with a hash of the tags and classes of its enclosing blocks."""

    text: str
    place: int


class Page(NamedTuple):
    """A parsed page. ``in_article`` is true if the markup identifies the lines as an article."""

    title: str
    in_article: bool
    lines: list[Line]


class _BoilerplateMarker:
    """A possible boilerplate element. ``is_plain`` means it or an ancestor has an unambiguous boilerplate name."""

    def __init__(
        self,
        outer: _BoilerplateMarker | None,
        is_plain: bool,
        is_form: bool,
        in_article: bool,
    ):
        self.outer = outer
        self.is_form = is_form
        self.in_article = in_article
        self.is_plain = is_plain or bool(outer and outer.is_plain)
        self.outermost = outer.outermost if outer else self


def _tokenize_names(value: str) -> list[list[str]]:
    """Split each name in a class or id into words, skipping names that describe a state or a topic."""
    names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in value.split()
    )
    return [name for name in names if name and name[0] not in MODIFIER_WORDS]


def _is_boilerplate_name(name: list[str]) -> bool:
    return all(word in BOILERPLATE_WORDS or word in CONTAINER_WORDS for word in name)


def _is_heading_anchor(tag: str, name: list[str]) -> bool:
    """Return whether an id within the content looks like a heading slug, such as "social-impact"."""
    return not _is_boilerplate_name(name) and (
        tag == "section" or tag in HEADING_TAGS or name[-1] not in BOILERPLATE_WORDS
    )


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    place: int = 0
    zone: int = PAGE
    is_furniture: bool = False
    in_header: bool = False
    in_link: bool = False
    article: object = None
    mark: _BoilerplateMarker | None = None

    def child(self, tag: str, attribute_text: str) -> _Element:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attribute_text)
        }
        role = attributes.get("role", "").lower()
        classes = _tokenize_names(attributes.get("class", ""))
        ids = _tokenize_names(attributes.get("id", ""))
        words = {word for name in classes + ids for word in name}
        names = classes + [
            name
            for name in ids
            if self.zone == PAGE or not _is_heading_anchor(tag, name)
        ]
        flagged_names = [
            name for name in names if not BOILERPLATE_WORDS.isdisjoint(name)
        ]
        is_form = "form" in (tag, role)
        marker = self.mark
        if flagged_names or is_form:
            marker = _BoilerplateMarker(
                marker,
                any(map(_is_boilerplate_name, flagged_names)),
                is_form,
                self.zone == ARTICLE,
            )
        is_root = tag in ("html", "body", "main") or role == "main"
        is_article = (
            tag == "article"
            or role == "article"
            or attributes.get("itemprop") == "articleBody"
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        is_boilerplate = tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES
        # In HTML semantics, a nested article represents a comment on the outer one.
        is_comment = tag == "article" and self.zone == ARTICLE
        is_header = (tag == "header" or "header" in words) and (
            self.zone > PAGE or words.isdisjoint(ARTICLE_WORDS)
        )
        is_block = tag in BLOCK_TAGS
        return _Element(
            tag,
            tag if is_block else self.block,
            (
                zlib.crc32(" ".join([tag, *sorted(words)]).encode(), self.place)
                if is_block
                else self.place
            ),
            max(
                self.zone,
                ARTICLE if is_article else MAIN if "main" in (tag, role) else PAGE,
            ),
            not is_root
            and (self.is_furniture or is_hidden or is_boilerplate or is_comment),
            not (is_root or is_article) and (self.in_header or is_header),
            self.in_link or (tag == "a" and "href" in attributes),
            self.article or (object() if is_article else None),
            None if is_root else marker,
        )


class _OpenElements:
    """A stack of open elements that handles HTML's optional end tags."""

    def __init__(self):
        self.stack, self.counts = [_Element()], Counter()

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            self.close("p")
        if tag == "a":
            self.close("a")
        while self.stack[-1].block in SIBLING_TAGS.get(tag, ()):
            self.close(self.stack[-1].block)
        if (
            tag not in VOID_TAGS
            and not attribute_text.endswith((" /", '"/', "'/"))
            and attribute_text != "/"
        ):
            self.stack.append(self.stack[-1].child(tag, attribute_text))
            self.counts[tag] += 1

    def close(self, tag: str) -> None:
        remaining = self.counts[tag] - 1
        while self.counts[tag] > remaining >= 0:
            self.counts[self.stack.pop().tag] -= 1


def _blocks(source: str, titles: list[str]) -> Iterator[list[tuple[str, _Element]]]:
    """Yield the (text, element) spans between consecutive block boundaries, and append titles to ``titles``."""
    elements, spans, position = _OpenElements(), [], 0
    while position < len(source):
        markup = _MARKUP.search(source, position)
        text = source[position : markup.start() if markup else None]
        if text and not elements.stack[-1].is_furniture:
            spans.append((_unescape_html(text), elements.stack[-1]))
        if not markup:
            break
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in BLOCK_TAGS and spans:
            yield spans
            spans = []
        if markup["closing"]:
            elements.close(tag)
        elif tag in _RAW_END_PATTERNS:
            end_tag = _RAW_END_PATTERNS[tag].search(source, position)
            if tag == "title":
                titles.append(source[position : end_tag.start()])
            position = end_tag.end()
        elif tag:
            elements.open(tag, markup["attributes"])
    yield spans


def _unescape_html(text: str) -> str:
    # Truncate numeric references: Python rejects integers with thousands of digits, which are not code points anyway.
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def _is_menu(spans: list[tuple[str, _Element]]) -> bool:
    """Return whether a block's link density, measured over letters and digits, is at least ``MENU_LINK_RATIO``."""
    link_chars = sum(
        sum(map(str.isalnum, text)) for text, element in spans if element.in_link
    )
    return link_chars > 0 and link_chars >= MENU_LINK_RATIO * sum(
        sum(map(str.isalnum, text)) for text, _ in spans
    )


def _find_content_markers(
    blocks: list[tuple[str, _Element]],
) -> set[_BoilerplateMarker | None]:
    """Return the markers that enclose the main content, with None representing unmarked text.

    The main content is the region with the greatest text length, weighted by its content signals: being unmarked,
    being in an article, or having an h1. An unambiguous (``is_plain``) marker subtracts one signal. If no region has
    a signal, a form that contains all the text is treated as the content.
    """
    lengths = Counter()
    h1_regions = {(elem.mark, elem.article) for _, elem in blocks if elem.block == "h1"}
    for text, elem in blocks:
        lengths[elem.mark, elem.article] += len(text)

    def score_region(marker: _BoilerplateMarker | None, article: object) -> float:
        is_plain = marker is not None and marker.is_plain
        is_article = article is not None and not (is_plain and marker.in_article)
        n_signals = (marker is None) + is_article + ((marker, article) in h1_regions)
        return n_signals and lengths[marker, article] * CONTENT_SIGNAL_WEIGHT ** (
            n_signals - is_plain
        )

    scores = {region: score_region(*region) for region in lengths}
    content_markers = {None}
    if not any(scores.values()):
        outermost = {marker.outermost for marker, _ in lengths}
        return {
            marker
            for marker in outermost
            if marker.is_form and not marker.is_plain and len(outermost) == 1
        }
    marker, _ = max(scores, key=scores.get)
    while marker:
        content_markers.add(marker)
        marker = marker.outer
    return content_markers


def parse_page(source: str) -> Page:
    """Extract the lines of the page's article, falling back to its main element and then to the whole page.

    Boilerplate, headers other than an article's headings, and lines that are mostly links are dropped. If any
    articles have an h1, only those are kept.
    """
    blocks, titles = [], []
    for spans in _blocks(source, titles):
        text = _COLLAPSIBLE_WHITESPACE.sub(
            " ", "".join(span_text for span_text, _ in spans)
        ).strip(" ")
        if not text.strip():
            continue
        element = spans[0][1]
        is_heading = element.zone > PAGE and element.block in HEADING_TAGS
        is_prose = element.zone == ARTICLE and (is_heading or element.block == "p")
        if (element.in_header and not is_heading) or (not is_prose and _is_menu(spans)):
            continue
        blocks.append((text, element))
    content_markers = _find_content_markers(blocks)
    blocks = [(text, elem) for text, elem in blocks if elem.mark in content_markers]
    titles += [text for text, elem in blocks if elem.block == "h1"]
    h1_articles = {elem.article for _, elem in blocks if elem.block == "h1"} - {None}
    zone = max((elem.zone for _, elem in blocks), default=PAGE)
    lines = [
        Line(text, elem.place)
        for text, elem in blocks
        if elem.zone == zone and (not h1_articles or elem.article in h1_articles)
    ]
    return Page("\n".join(titles), zone == ARTICLE, lines)
