"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR", 2010).

The parser splits a page into *lines*, one per text block, regardless of source formatting. The lines' text-to-tag
ratios are smoothed with a Gaussian kernel and split into two clusters, and the higher cluster is treated as content.
The selection is then expanded to the enclosing element to include adjacent headings and short paragraphs.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallywing.llm.arrays import map_text_batches

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "script style title template noscript svg iframe canvas select textarea button audio video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "p li dd dt blockquote pre td th caption figcaption".split()
)
_CONTAINER_TAGS = set("main article section div td center".split())
_BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | set("body ul ol dl table tr figure hr address details summary".split())
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= {"td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(r"""(?x) (?<!has-)(?<!with-)(?<!no-) \b(?:
    ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo|banner
    |nav|navbar|navigation|menu|breadcrumbs?|pagination|masthead|footer|contentinfo|sidebar|aside|complementary|widget
    |cookies?|consent|gdpr|notice|alert|dialog|modal|popup|newsletter|subscribe|signup|login
    |share|sharing|social|related|recommended|comments?|replies|reply|discussion)\b""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{1000,}")
_SIGMA = 1.0
# Maximum number of lines by which a title may precede the article body, allowing for a byline or similar.
_LEAD_LINES = 3


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element and the state its descendants inherit. Its text spans the line range [`first`, `end`)."""

    tag: str
    classes: str = ""
    block: str = ""
    outer: "_Element | None" = None
    article: "_Element | None" = None
    furniture: "_Element | None" = None
    unseen: bool = False
    link: bool = False
    main: bool = False
    first: int = 0
    end: int = 0


@dataclass(slots=True)
class _Line:
    text: str
    linked: int
    tags: int
    element: _Element

    @property
    def is_link(self) -> bool:
        return 2 * self.linked > len(self.text)


def _create_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    # Ignore heading ids, which repeat the heading text, and classes in code blocks, which are for syntax highlighting.
    name_attrs = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    is_code = parent.block == "pre" and tag not in _BLOCK_TAGS
    names = (
        " ".join(attributes.get(attr) or "" for attr in name_attrs)
        if attributes and not is_code
        else ""
    )
    names = names and re.sub(r"_+|\d+|(?<=[a-z])(?=[A-Z])", "-", names).lower()
    is_main = tag == "main" or attributes.get("role") == "main"
    if tag == "header" or "header" in names:
        is_boilerplate = not (
            parent.article
            or parent.main
            or re.search(r"(?:article|entry|post|story)-header", names)
        )
    else:
        # Treat a nested article as a comment on the outer article.
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            tag == "article" and parent.article is not None
        )
    if names and not is_main and tag not in ("html", "body"):
        is_boilerplate = (
            is_boilerplate or _BOILERPLATE_NAME_PATTERN.search(names) is not None
        )
    is_hidden = bool(attributes) and (
        "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
    element = _Element(
        tag,
        (attributes.get("class") or "").strip(),
        block=tag if tag in _BLOCK_TAGS else parent.block,
        outer=(
            parent
            if parent.tag in _CONTAINER_TAGS or parent.outer is None
            else parent.outer
        ),
        article=parent.article,
        unseen=parent.unseen
        or is_hidden
        or tag in _IGNORED_TAGS
        or (is_boilerplate and tag == "span"),
        furniture=parent.furniture,
        link=parent.link or (tag == "a" and "href" in attributes),
        main=parent.main or is_main,
    )
    if tag == "article" and parent.article is None:
        element.article = element
    if is_boilerplate:
        element.furniture = element
    return element


class _LineParser(HTMLParser):
    """Parses a page into lines, recovering from unclosed elements much as a browser does."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self._open = [_Element("")]
        self._counts = Counter()
        self._parts = []
        self._linked = 0
        self._tags = 0
        self._source = None

    def handle_starttag(self, tag: str, attributes: list) -> None:
        while (
            tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ())
            and self._open[-1].tag not in _IGNORED_TAGS
        ):
            self._close(self._open[-1].block)
        if tag == "a" and self._counts[tag]:
            self._close(tag)
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(_create_element(self._open[-1], tag, dict(attributes)))
            self._open[-1].first = len(self.lines)
            self._counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._counts[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen:
            return
        if not data.isspace():
            if (
                self._source is not None
                and self._source.furniture is not element.furniture
            ):
                self._end_line()
            self._source = self._source or element
            self._linked += len(data.strip()) if element.link else 0
        self._parts.append(data)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip `<![...>` sections as browsers do; the base class raises an error on most of them."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Discard a truncated trailing tag or comment so it isn't emitted as text.
        if re.match(r"<!--|<[A-Za-z!/?][^>]*\Z", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)

    def _close(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._counts[element.tag] -= 1
            if element.tag in _BLOCK_TAGS and not element.unseen:
                self._end_line()
            element.end = len(self.lines)
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                _Line(text, self._linked, max(self._tags, 1), self._source)
            )
            self._tags = 0
        self._parts, self._linked, self._source = [], 0, None


def _dense_line_mask(ratios: np.ndarray) -> np.ndarray:
    """Smooth the text-to-tag ratios, run k-means with k=2 and return a mask of the higher cluster."""
    radius = int(3 * _SIGMA)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / _SIGMA) ** 2)
    # Use a log scale so that one very long paragraph doesn't become the only member of the higher cluster.
    smoothed = np.convolve(np.log1p(ratios), kernel / kernel.sum())[radius:-radius]
    dense = smoothed >= (smoothed.min() + smoothed.max()) / 2
    while not dense.all():
        updated = smoothed >= min(
            (smoothed[dense].mean() + smoothed[~dense].mean()) / 2, smoothed.max()
        )
        if (updated == dense).all():
            break
        dense = updated
    return dense


def _find_region(line: _Line, prefix_counts: list[int]) -> _Element:
    """Return the line's enclosing article, falling back to the nearest container with at least two candidate lines."""
    element = line.element
    if element.article is not None:
        return element.article
    while element.outer and (
        element.tag not in _CONTAINER_TAGS
        or prefix_counts[element.end] - prefix_counts[element.first] < 2
    ):
        element = element.outer
    return element


def _non_boilerplate_mask(lines: list[_Line]) -> np.ndarray:
    cum_chars = [0, *accumulate(len(line.text) - line.linked for line in lines)]
    cum_titles = [0, *accumulate(line.element.block == "h1" for line in lines)]

    def is_page_wrapper(element: _Element) -> bool:
        # A container with a title and most of the text is not boilerplate, whatever its name suggests.
        has_most_text = (
            2 * (cum_chars[element.end] - cum_chars[element.first]) > cum_chars[-1]
        )
        return (
            element.tag in (*_CONTAINER_TAGS, "form")
            and has_most_text
            and cum_titles[element.end] > cum_titles[element.first]
        )

    return np.array(
        [
            line.element.furniture is None or is_page_wrapper(line.element.furniture)
            for line in lines
        ],
        bool,
    )


def _find_title(lines: list[_Line], candidate_mask: np.ndarray) -> int | None:
    """Return the index of the first h1, or else h2, followed by text rather than links, or None if there is none."""
    headings = [
        (lines[i].element.block, i)
        for i, next_idx in pairwise(np.flatnonzero(candidate_mask))
        if lines[i].element.block in ("h1", "h2") and not lines[next_idx].is_link
    ]
    return min(headings)[1] if headings else None


def _semantic_content_mask(
    lines: list[_Line], candidate_mask: np.ndarray, title_idx: int | None
) -> np.ndarray:
    """Restrict candidates to the page's main or article elements, if any, keeping the title and its lead paragraphs."""
    for predicate in (
        lambda element: element.main,
        lambda element: element.article is not None,
    ):
        semantic_mask = candidate_mask & [predicate(line.element) for line in lines]
        if any(not lines[i].is_link for i in np.flatnonzero(semantic_mask)):
            if title_idx is not None and not any(
                lines[i].element.block == "h1" for i in np.flatnonzero(semantic_mask)
            ):
                is_outside_prose = ~semantic_mask & [
                    line.element.block in _PROSE_TAGS for line in lines
                ]
                semantic_mask[
                    list(takewhile(is_outside_prose.item, range(title_idx, len(lines))))
                ] = True
            candidate_mask = candidate_mask & semantic_mask
    return candidate_mask


def _best_region_mask(
    lines: list[_Line],
    candidate_mask: np.ndarray,
    weights: np.ndarray,
    title_idx: int | None,
) -> np.ndarray:
    """Return a line mask for the highest-scoring region. The innermost region under the title gets a 4x boost."""
    prefix_counts = [0, *np.cumsum(candidate_mask).tolist()]
    scores = Counter()
    for i in np.flatnonzero(weights):
        scores[_find_region(lines[i], prefix_counts)] += weights[i]

    def has_title(region: _Element) -> bool:
        return (
            title_idx is not None
            and title_idx < region.end
            and prefix_counts[region.first] - prefix_counts[title_idx] <= _LEAD_LINES
        )

    if titled_regions := list(filter(has_title, scores)):
        scores[min(titled_regions, key=lambda region: region.end)] *= 4
    best = max(scores, key=scores.get)
    region_mask = np.zeros(len(lines), bool)
    region_mask[
        min(title_idx, best.first) if has_title(best) else best.first : best.end
    ] = True
    # An article may span several matching siblings if they have a class, are sections or share a title.
    under_title = (
        title_idx is not None
        and title_idx < best.first
        and lines[title_idx].element.outer is best.outer
    )
    if best.classes or best.tag == "section" or under_title:
        start = (
            title_idx
            if under_title
            or (has_title(best) and lines[title_idx].element.block == "h1")
            else 0
        )
        for region in scores:
            if _are_matching_siblings(region, best) and region.end > start:
                region_mask[
                    (
                        min(title_idx, region.first)
                        if has_title(region)
                        else region.first
                    ) : region.end
                ] = True
    if under_title and (best.classes or best.outer.tag):
        region_mask[_find_lead_paragraphs(lines, candidate_mask, title_idx, best)] = (
            True
        )
    return region_mask & candidate_mask


def _are_matching_siblings(a: _Element, b: _Element) -> bool:
    return (a.outer, a.tag, a.classes) == (b.outer, b.tag, b.classes)


def _find_lead_paragraphs(
    lines: list[_Line], candidate_mask: np.ndarray, title_idx: int, region: _Element
) -> list[int]:
    """Return the indices of the title and contiguous prose through `region` and matching siblings, however short."""

    def is_continuation(i: int) -> bool:
        element = lines[i].element
        if region.first <= i < region.end:
            return True
        if element.block not in _PROSE_TAGS or lines[i].is_link:
            return False
        return _are_matching_siblings(element.outer, region) or (
            element.outer is region.outer and i < region.first
        )

    return [
        title_idx,
        *takewhile(
            is_continuation,
            filter(candidate_mask.item, range(title_idx + 1, region.outer.end)),
        ),
    ]


def _extract_content_lines(lines: list[_Line]) -> list[_Line]:
    candidate_mask = _non_boilerplate_mask(lines)
    if not candidate_mask.any():
        return []
    candidate_mask = _semantic_content_mask(
        lines, candidate_mask, _find_title(lines, candidate_mask)
    )
    # Link text and boilerplate are treated as markup, so they don't count towards text length.
    text_lengths = candidate_mask * [
        max(len(line.text) - line.linked, 0) for line in lines
    ]
    if not text_lengths.any():
        return []
    dense = _dense_line_mask(text_lengths / [line.tags for line in lines])
    dense[text_lengths.argmax()] = True

    region_mask = _best_region_mask(
        lines, candidate_mask, dense * text_lengths, _find_title(lines, candidate_mask)
    )
    prose_tags = _PROSE_TAGS | {
        lines[i].element.block
        for i in np.flatnonzero(region_mask * dense * text_lengths)
    }
    return [
        lines[i]
        for i in np.flatnonzero(region_mask)
        if _is_content_line(lines[i], dense[i], prose_tags)
    ]


def _is_content_line(line: _Line, is_dense: bool, prose_tags: set[str]) -> bool:
    """Return whether to keep a line in the region. Link-heavy lines must be text-dense headings or paragraphs."""
    if line.is_link:
        return is_dense and (
            line.element.block == "p" or line.element.block in _HEADING_TAGS
        )
    return is_dense or line.element.block in prose_tags


def extract(html: str) -> str:
    """Return the main text of one page; see `extract_main_text`."""
    parser = _LineParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("&#0", html))
    parser.close()
    return " ".join(line.text for line in _extract_content_lines(parser.lines))


def extract_main_text(html: Column | str) -> Column:
    """Extract the main text of each full HTML page, removing markup, menus, ads, notices, forms and comments.

    Character references are decoded, whitespace is collapsed, and blocks are joined with one space in document order.
    Malformed HTML is parsed on a best-effort basis. Returns "" for a null page or one with only links and boilerplate.
    """
    return map_text_batches(
        lambda pages: pa.array(map(extract, pages.to_pylist()), pa.string()),
        "string",
        html,
    )
