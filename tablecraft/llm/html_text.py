"""Extract the main text of web pages using line-based text density.

Stripping the markup turns a page into lines: one per text block, plus blank lines at container
boundaries. A sliding-window sum of line lengths rises sharply where the article begins (the surge) and
drops to zero where it ends (the dive). Link text has zero weight. Text marked up as boilerplate, such as
menus and ads, is heavily penalised, while text marked up as an article or main content is slightly
boosted. The density still determines the content range; only boilerplate embedded within the main text
is removed based on its tag or name.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tablecraft.functions.columns import ColumnLike, column
from tablecraft.llm.words import text_array, iter_utf8_bytes

WINDOW_LINES = 3
# One boundary (e.g. around a quotation) keeps the window sum positive; two (e.g. between siblings) drop it to zero.
BLANK_LINES_PER_BOUNDARY = 2
SURGE_RATIO = 0.6
# Weight multiplier for text following a headline, so that a short article outweighs its comments.
HEADLINE_FACTOR = 4
# Weight multiplier for text marked up as an article or main content. It is below 1 / SURGE_RATIO so that equally
# long text elsewhere still meets the threshold, because teasers and comments are also marked up as articles.
SEMANTIC_MARKUP_FACTOR = 1.5
# Weight multiplier applied once per boilerplate score point. Clear boilerplate scores 2; an ambiguous name scores 1.
BOILERPLATE_PENALTY_FACTOR = 0.1

# HTML element categories.
_RAW_TEXT_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "noframes",
    "iframe",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_PAGE_LEVEL_TAGS = {"body", "html", "main"}
_CONTAINER_TAGS = {"article", "center", "div", "main", "section", "td"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_WIDGET_TAGS = {
    "audio",
    "button",
    "canvas",
    "datalist",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = {"p", "pre", "blockquote", "address", "figure", "figcaption"}
_LIST_TAGS = {
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "table",
    "caption",
    "tr",
    "th",
    "details",
    "summary",
    "fieldset",
}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | _HEADING_TAGS
    | _PARAGRAPH_TAGS
    | _LIST_TAGS
    | {"body", "br", "hr"}
)
_IMPLICITLY_CLOSED_TAGS = {"li", "dt", "dd", "td", "th", "tr"}
_PHRASING_TAGS = {
    "a",
    "b",
    "big",
    "code",
    "em",
    "font",
    "i",
    "small",
    "span",
    "strong",
    "sub",
    "sup",
    "u",
}

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination toolbar search
    header masthead topbar footer contentinfo copyright
    side sidebar aside complementary widget widgets related recommended share sharing social
    notice notices alert cookie cookies consent gdpr banner popup modal dialog newsletter subscribe signup login
    ad ads advert adverts advertisement advertisements advertising adsbygoogle sponsor sponsored promo
    comment comments commentlist reply replies disqus""".split()
)
# Words that only describe position or layout, as in "ad-slot" or "site-footer".
_LAYOUT_WORDS = set(
    """area articles bar block body bottom box buttons col column container content form global icons inner item
    left links list main outer page panel posts primary right section site slot stories text thread top unit
    wrap wrapper""".split()
)
_ARTICLE_HEADER_PATTERN = re.compile(
    r"(?:article|content|entry|post|story)[-_]*header", re.IGNORECASE
)
# Names such as "has-sidebar" or "tag-social" describe the page instead of naming a part of it.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|and|tag|category|layout)[-_]"
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Semantic rank of a line, based on its enclosing markup.
_ANYWHERE, _IN_MAIN_PART, _IN_ARTICLE = range(3)


@dataclass(eq=False, repr=False)
class _Container:
    """A container element in a page. ``kind`` is its tag followed by its class or id, if any."""

    kind: str = ""
    parent: "_Container | None" = None
    depth: int = 0
    doubts: int = 0
    # The nearest enclosing boilerplate container, which may be this one.
    furniture: "_Container | None" = None
    # Number of lines in this container and its descendants.
    lines: int = 0


class Line(NamedTuple):
    """A text block and its innermost ``container``. ``weight`` is its length excluding link text."""

    text: str
    weight: float
    container: _Container | None = None
    standing: int = _ANYWHERE
    is_headline: bool = False


class _Element(NamedTuple):
    tag: str
    container: _Container
    standing: int = _ANYWHERE
    in_link: bool = False
    is_invisible: bool = False
    in_own_header: bool = False
    # Stack index of the nearest non-phrasing element.
    block_depth: int = 0


def main_text(page: ColumnLike, surge_share: float = SURGE_RATIO) -> Column:
    """Extract the article text from an HTML column, one line per block, or an empty string if there is none.

    Pages may have any length. Character references are decoded, and whitespace within a block is collapsed.
    Null pages are treated as empty, and malformed or deeply nested markup is parsed leniently without raising.
    Pages are processed independently, so duplicate rows get identical text and empty input produces no rows.
    """

    @arrow_udf("string")
    def article_text(pages: pa.Array) -> pa.Array:
        return text_array(
            [
                extract_main_text(page.decode(errors="replace"), surge_share).encode()
                for page in iter_utf8_bytes(pages)
            ]
        )

    return article_text(column(page))


def extract_main_text(page: str, surge_share: float = SURGE_RATIO) -> str:
    """Extract the article text from a single HTML page. See ``main_text``."""
    lines = list(_pad_and_weight_lines(_filter_boilerplate(_extract_text_lines(page))))
    start, end = surge_and_dive([line.weight for line in lines], surge_share)
    if start == end:
        return ""
    # Extend the range across low-density gaps, such as tables or link lists, if text continues in the same container.
    main_container = max(lines[start:end], key=attrgetter("weight")).container
    if main_container.depth:
        content_indices = [
            i
            for i, line in enumerate(lines)
            if line.weight and line.container is main_container
        ]
        start, end = min(start, content_indices[0]), max(end, content_indices[-1] + 1)
    preceding = [line for line in lines[:start] if line.weight][-1:]
    headline = [
        line
        for line in preceding
        if line.is_headline and line.container.furniture is main_container.furniture
    ]
    return "\n".join(
        line.text for line in [*headline, *lines[start:end]] if line.weight
    )


def surge_and_dive(
    weights: Sequence[float], surge_share: float = SURGE_RATIO
) -> tuple[int, int]:
    """Return the [start, end) line range of the main text.

    Consecutive positive window sums form a region. A region qualifies if it reaches ``surge_share`` of both
    the total and the peak of the largest region. The range runs from the start of the first qualifying
    region to the end of the last, which preserves short lines at the edges and between regions.
    """
    window_sums = [sum(weights[i : i + WINDOW_LINES]) for i in range(len(weights))]
    regions = [
        list(region)
        for has_text, region in groupby(
            range(len(window_sums)), lambda i: window_sums[i] > 0
        )
        if has_text
    ]
    if not regions:
        return 0, 0
    region_stats = [
        (sum(window_sums[i] for i in region), max(window_sums[i] for i in region))
        for region in regions
    ]
    min_total, min_peak = (surge_share * stat for stat in max(region_stats))
    dense_regions = [
        region
        for region, stats in zip(regions, region_stats)
        if stats[0] >= min_total and stats[1] >= min_peak
    ]
    return dense_regions[0][0], dense_regions[-1][-1] + 1


def _filter_boilerplate(lines: list[Line]) -> list[Line]:
    """Downweight lines by their boilerplate score and drop boilerplate embedded within the main text.

    A boilerplate container may itself hold the main text if it is a form or has a headline plus other lines.
    """
    min_score = min((line.container.doubts for line in lines), default=0)
    lines = [
        line._replace(
            weight=line.weight
            * BOILERPLATE_PENALTY_FACTOR ** (line.container.doubts - min_score)
        )
        for line in lines
    ]
    headline_containers = {
        line.container.furniture for line in lines if line.is_headline
    }
    weights = Counter()
    for line in lines:
        boilerplate = line.container.furniture
        tag = boilerplate and boilerplate.kind.split()[0]
        if tag in (None, "form") or (
            tag != "header"
            and boilerplate in headline_containers
            and boilerplate.lines > 1
        ):
            weights[boilerplate] += line.weight
    content_container = max(weights, key=weights.get, default=None)
    content_indices = [
        i
        for i, line in enumerate(lines)
        if line.weight and line.container.furniture is content_container
    ]
    if not content_indices:
        return []
    return [
        line
        for i, line in enumerate(lines)
        if line.container.furniture is content_container
        or not content_indices[0] < i < content_indices[-1]
    ]


def _pad_and_weight_lines(lines: list[Line]) -> Iterator[Line]:
    """Insert blank lines between containers, and boost lines after a headline or inside article or main markup."""
    remaining_lines = Counter(line.container for line in lines if line.weight)
    remaining_weight = Counter()
    for line in lines:
        remaining_weight[line.container] += line.weight
    factor = 1
    headline_container = None
    cumulative_weight = 0
    sentinel = Line("", 1)
    for prev_line, line, next_line in zip(
        [sentinel, *lines], lines, [*lines[1:], sentinel]
    ):
        boundaries = (
            _count_boundaries(prev_line.container, line.container)
            if prev_line.container
            else 2
        )
        # An article forms its own density region, unless it is embedded in a headline's text or is the body after its lead.
        is_body = (
            line.standing == _IN_ARTICLE != prev_line.standing
            and remaining_weight[line.container] > cumulative_weight
        )
        is_continuation = factor > 1 and (
            is_body or remaining_lines[headline_container]
        )
        if _IN_ARTICLE in (prev_line.standing, line.standing) and not is_continuation:
            boundaries *= 2
        blank_count = min(boundaries * BLANK_LINES_PER_BOUNDARY, WINDOW_LINES)
        yield from [Line("", 0)] * blank_count
        if line.is_headline:
            factor = HEADLINE_FACTOR
            headline_container = line.container
            cumulative_weight = 0
        elif blank_count == WINDOW_LINES:
            factor = 1
        cumulative_weight += line.weight
        remaining_weight[line.container] -= line.weight
        remaining_lines[line.container] -= line.weight > 0
        # Treat consecutive link lines as a menu, but keep a single link line surrounded by text.
        in_same_container = prev_line.container is line.container is next_line.container
        is_within_text = (
            prev_line.weight
            and next_line.weight
            and (line.standing == _IN_ARTICLE or in_same_container)
        )
        weight = line.weight or (
            min(prev_line.weight, next_line.weight, 1) if is_within_text else 0
        )
        yield line._replace(
            weight=weight * factor * (SEMANTIC_MARKUP_FACTOR if line.standing else 1)
        )


def _count_boundaries(current: _Container, other: _Container) -> int:
    """Count the containers closed or opened between two lines, ignoring sibling paragraphs or sections of the same kind.

    A boilerplate boundary counts as two. Each container opens and closes once, so a page takes linear time.
    """
    if current.furniture is not other.furniture:
        return 2
    closed, opened = [], []
    while current is not other:
        if current.depth >= other.depth:
            closed.append(current)
            current = current.parent
        else:
            opened.append(other)
            other = other.parent
    if closed and [container.kind for container in closed] == [
        container.kind for container in opened
    ]:
        are_paragraphs = (
            closed[-1].kind == "div" and closed[-1].lines == opened[-1].lines == 1
        )
        if are_paragraphs or closed[-1].kind.startswith(("section", "div ")):
            return 0
    return len(closed) + len(opened)


def _extract_text_lines(page: str) -> list[Line]:
    """Strip markup and invisible content, and return one line per remaining text block."""
    elements = _OpenElements()
    lines = []
    fragments = []
    weight = 0
    for text, markup in _tokenize_html(page):
        element = elements.innermost
        if text and not element.is_invisible and not elements.in_byline:
            fragments.append(html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)))
            weight += 0 if element.in_link else len(" ".join(fragments[-1].split()))
        tag = markup["tag"].lower() if markup else "body"
        if tag in _BLOCK_TAGS:
            if block := " ".join("".join(fragments).split()):
                weight = 0 if 5 * weight < len(block) else weight
                lines.append(
                    Line(
                        block,
                        weight,
                        element.container,
                        element.standing,
                        "h1" in elements,
                    )
                )
                element.container.lines += 1
            fragments, weight = [], 0
        if markup and markup["closing"]:
            elements.close(tag)
        elif (
            markup
            and tag not in _VOID_TAGS
            and not re.search(r"""(?:^|[\s"'])/\Z""", markup["attributes"][-2:])
        ):
            elements.open(tag, markup["attributes"])
    for container in reversed(elements.containers):
        container.parent.lines += container.lines
    return lines


def _tokenize_html(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield (preceding text, tag match) for each tag, then (trailing text, None). Comments and scripts are skipped."""
    position, text = 0, []
    while markup := _MARKUP_PATTERN.search(page, position):
        text.append(page[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if (
            tag in _RAW_TEXT_TAGS
            and not markup["closing"]
            and not markup["attributes"].endswith("/")
        ):
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
        elif tag:
            yield "".join(text), markup
            text = []
    yield "".join([*text, page[position:]]), None


class _OpenElements:
    """Stack of open elements at the current parse position. Tolerates missing or out-of-order end tags."""

    def __init__(self):
        self.containers: list[_Container] = []
        self._stack = [_Element("", _Container())]
        self._open = Counter()

    def __contains__(self, tag: str) -> bool:
        return self._open[tag] > 0

    @property
    def innermost(self) -> _Element:
        return self._stack[-1]

    @property
    def in_byline(self) -> bool:
        """Whether the current text is article metadata: inside the article's header, but not its headline or lead."""
        return self.innermost.in_own_header and self._stack[
            self.innermost.block_depth
        ].tag not in {"p", *_HEADING_TAGS}

    def close(self, tag: str) -> None:
        closed = None
        while self._open[tag] and closed != tag:
            closed = self._stack.pop().tag
            self._open[closed] -= 1

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS and self._stack[self.innermost.block_depth].tag == "p":
            self.close("p")
        if (
            tag in _IMPLICITLY_CLOSED_TAGS
            and self._stack[self.innermost.block_depth].tag == tag
        ):
            self.close(tag)
        parent = self.innermost
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        semantic_rank = max(parent.standing, _semantic_rank(tag, attributes))
        is_article_header = (
            tag == "header" and semantic_rank
        ) or _ARTICLE_HEADER_PATTERN.search(attributes.get("class", ""))
        boilerplate_score = (
            0 if is_article_header else _boilerplate_score(tag, attributes)
        )
        # Treat an article as a single container, regardless of its nested sections.
        starts_container = parent.standing != _IN_ARTICLE and (
            semantic_rank > parent.standing or tag in _CONTAINER_TAGS
        )
        container = parent.container
        if starts_container or boilerplate_score == 2 or tag == "form":
            container = _child_container(container, tag, attributes, boilerplate_score)
            self.containers.append(container)
        element = _Element(
            tag,
            container,
            semantic_rank,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            is_invisible=tag not in _PAGE_LEVEL_TAGS
            and (parent.is_invisible or _is_invisible(tag, attributes)),
            in_own_header=parent.in_own_header or bool(is_article_header),
            block_depth=(
                parent.block_depth if tag in _PHRASING_TAGS else len(self._stack)
            ),
        )
        self._stack.append(element)
        self._open[tag] += 1


def _child_container(
    parent: _Container, tag: str, attributes: dict[str, str], boilerplate_score: int
) -> _Container:
    # Ignore a section's id, which reflects its title rather than its kind.
    name = attributes.get("class") or (
        "" if tag == "section" else attributes.get("id", "")
    )
    container = _Container(f"{tag} {name}".strip(), parent, parent.depth + 1)
    if tag not in _PAGE_LEVEL_TAGS:
        container.doubts = parent.doubts + boilerplate_score
        container.furniture = (
            container if boilerplate_score == 2 or tag == "form" else parent.furniture
        )
    return container


def _semantic_rank(tag: str, attributes: dict[str, str]) -> int:
    markers = (tag, attributes.get("role"), attributes.get("itemprop"))
    if "article" in markers or "articleBody" in markers:
        return _IN_ARTICLE
    return _IN_MAIN_PART if "main" in markers else _ANYWHERE


def _boilerplate_score(tag: str, attributes: dict[str, str]) -> int:
    """Return 2 if a block's tag or name marks it as boilerplate, 1 for a form or an ambiguous name, and 0 otherwise.

    A class is classified by its last word, as in "video-ad". An id may be a title, such as "binary-search",
    so it scores 2 only if all its non-layout words indicate boilerplate.
    """
    if tag not in _BLOCK_TAGS or tag in _PAGE_LEVEL_TAGS:
        return 0
    score = 1 if tag == "form" else 2 * (tag in _BOILERPLATE_TAGS)
    for attribute in attributes.keys() & {"class", "id", "role"}:
        for name in (
            re.sub("(?<=[a-z])(?=[A-Z])", "-", attributes[attribute]).lower().split()
        ):
            keyword_matches = [
                word in _BOILERPLATE_WORDS
                for word in re.findall("[a-z]+", name)
                if word not in _LAYOUT_WORDS
            ]
            if any(keyword_matches) and not _MODIFIER_NAME_PATTERN.search(name):
                score = max(
                    score,
                    1
                    + (
                        all(keyword_matches)
                        if attribute == "id"
                        else keyword_matches[-1]
                    ),
                )
    return score


def _is_invisible(tag: str, attributes: dict[str, str]) -> bool:
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return (
        tag in _WIDGET_TAGS
        or is_hidden
        or bool(_INVISIBLE_STYLE_PATTERN.search(attributes.get("style", "")))
    )
