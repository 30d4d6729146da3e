"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

A streaming parser splits the page into lines, one per block. Each line's text-to-tag ratio is smoothed over its
neighbours, and two-means clustering finds the threshold between content and boilerplate. Elements containing lines
above the threshold become candidate content regions, so an article keeps its short paragraphs too. Within the
selected regions, runs of links below the threshold are treated as menus.

Links and explicitly marked boilerplate do not count as text. A partial match on a boilerplate name, such as
"side-effects" or "ad-slot", does not exclude an element on its own: the ratios decide in that case.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from fadeaway.llm.frames import map_texts

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark math nobr "
    "picture q rp rt ruby s samp script small span strike strong style sub sup svg time tt u var wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" and "tag-social" describe an element's contents or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![^\s_-])(?:has|no|with|without)[-_]\S+|(?<!\S)(?:category|tag)-\S+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_FEED_CHARS = 2**16
# Minimum fraction of the best region's dense-text score that another region needs to be kept.
_MIN_CANDIDATE_RATIO = 0.5
# Factor that boosts dense text in an article or with a headline, and penalises it in suspected boilerplate.
_HINT_FACTOR = 4


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    kind: str
    parent: "_Element | None"
    first: int
    end: int | None = None
    unseen: bool = False
    linked: bool = False
    region: "_Element | None" = None

    @property
    def lines(self) -> slice:
        return slice(self.first, self.end)

    def holds(self, other: "_Element") -> bool:
        return self.first <= other.first and other.end <= self.end


@dataclass(slots=True)
class _Line:
    text: str
    plain_chars: int
    tags: int
    region: _Element
    heading: bool

    @property
    def mostly_links(self) -> bool:
        return 3 * self.plain_chars <= len(self.text)


def _boilerplate_score(tag: str, labels: str, in_article: bool) -> float:
    """Return 1 if the tag or a whole name indicates boilerplate, a fraction for a partial name match, else 0."""
    if tag in ("html", "body", "main"):
        return 0
    exempt = "header" if in_article else None
    score = tag in _BOILERPLATE_TAGS and tag != exempt
    for name in _MODIFIER_CLASS_PATTERN.sub("", labels).split() if labels else ():
        words = [word.lower() for word in _NAME_PART_PATTERN.findall(name)]
        score = max(
            score,
            sum(word in _BOILERPLATE_NAMES and word != exempt for word in words)
            / max(len(words), 1),
        )
    return score


class _LineReader(HTMLParser):
    """Convert parser events to lines without building a DOM, tolerating missing and unmatched end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.furniture: list[_Element] = []
        self.doubtful: list[_Element] = []
        self.headlines: list[int] = []
        self._top = _Element("", "", None, 0)
        self._top.region = self._top
        self._open = Counter()
        self._parts = []
        self._plain_chars = 0
        self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE_TAGS and not self._top.unseen:
            self._end_line()
        if tag == self._top.tag and (tag in _OPTIONAL_END_TAGS or tag == "a"):
            self._pop()
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        parent = self._top
        values = {name: value or "" for name, value in attrs}
        element = _Element(tag, values.get("class", ""), parent, len(self.lines))
        labels = " ".join(
            values[name] for name in ("class", "id", "role") if name in values
        )
        in_article = parent.region.tag == "article"
        score = _boilerplate_score(tag, labels, in_article)
        hidden = (
            "hidden" in values
            or "style" in values
            and bool(_HIDDEN_STYLE_PATTERN.search(values["style"]))
        )
        element.unseen = (
            parent.unseen
            or tag in _IGNORED_TAGS
            or hidden
            or score == 1
            and tag in _INLINE_TAGS
        )
        element.linked = tag == "a" and "href" in values or parent.linked
        element.region = (
            element if tag in _CONTAINER_TAGS and not in_article else parent.region
        )
        if score == 1 or score and tag not in _INLINE_TAGS and tag not in _HEADING_TAGS:
            (self.furniture if score == 1 else self.doubtful).append(element)
        if tag in ("h1", "main"):
            self.headlines.append(len(self.lines))
        self._top = element
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._top.unseen:
            self._end_line()
        self._tags += 1
        while self._open[tag] and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._top.unseen:
            self._parts.append(data)
            if not self._top.linked:
                self._plain_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._top is not None:
            self._pop()

    def _pop(self) -> str:
        closed, self._top = self._top, self._top.parent
        closed.end = len(self.lines)
        self._open[closed.tag] -= 1
        return closed.tag

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append(
                _Line(
                    text,
                    self._plain_chars,
                    self._tags,
                    self._top.region,
                    self._top.tag in _HEADING_TAGS,
                )
            )
            self._tags = 0
        self._parts, self._plain_chars = [], 0


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing to the line ratios, renormalising the kernel at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(ratios, kernel) / np.convolve(np.ones(len(ratios)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the lowest value of the upper cluster in the split that minimises within-cluster variance."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return sorted_values[between_variance.argmax() + 1]


def text_to_tag_ratios(chars: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Return text-to-tag ratios, log-scaled so that one very long paragraph does not form its own cluster."""
    return np.log1p(chars / np.maximum(tags, 1))


def _threshold_margins(density: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Return each line's margin over the threshold, capping the threshold so at least one line with text meets it."""
    return density - min(two_means_threshold(density), density[chars > 0].max())


def _non_boilerplate_mask(
    page: _LineReader, chars: np.ndarray, is_headline: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines that may be content.

    A container with most of the text is treated as the page wrapper, regardless of its name, if it contains the
    headline, or if the non-boilerplate lines have no headline, no article and very little text.
    """
    boilerplate_depth = np.zeros(len(chars), int)
    for element in page.furniture:
        boilerplate_depth[element.lines] += 1
    eligible = boilerplate_depth == 0
    total = chars.sum()
    for element in page.furniture:
        if (
            element.tag in _CONTAINER_TAGS
            and (n_chars := chars[element.lines].sum()) > total / 2
        ):
            has_hint = any(
                is_headline[i] or page.lines[i].region.tag == "article"
                for i in np.flatnonzero(eligible)
            )
            if (
                is_headline[element.lines].any()
                or not has_hint
                and n_chars > _HINT_FACTOR * chars[eligible].sum()
            ):
                boilerplate_depth[element.lines] -= 1
    return boilerplate_depth == 0


def _find_content_regions(
    page: _LineReader, dense_chars: np.ndarray, is_headline: np.ndarray
) -> list[_Element]:
    """Return the best region by dense text, then other high-scoring regions and siblings with its tag and class.

    An article with both a headline and dense text ranks first regardless of length.
    """

    def score_regions(weights: np.ndarray) -> dict[_Element, float]:
        totals = Counter()
        for i in np.flatnonzero(weights):
            totals[page.lines[i].region] += weights[i]
        return {
            region: total
            * _HINT_FACTOR ** ((region.tag == "article") + (region in headline_regions))
            for region, total in totals.items()
        }

    headline_regions = {page.lines[i].region for i in np.flatnonzero(is_headline)}
    weighted_chars = dense_chars.copy()
    trusted_chars = dense_chars.copy()
    for element in page.doubtful:
        weighted_chars[element.lines] /= _HINT_FACTOR
    scores = score_regions(weighted_chars) or score_regions(dense_chars)
    best = max(
        scores,
        key=lambda region: (
            region.tag == "article" and region in headline_regions,
            scores[region],
        ),
    )
    for element in page.doubtful:
        trusted_chars[element.lines] *= element.holds(best)
    min_score = _MIN_CANDIDATE_RATIO * score_regions(dense_chars)[best]
    candidates = [
        region
        for region, score in score_regions(trusted_chars).items()
        if score >= min_score
    ]
    if not best.kind and best.tag != "section":
        return [best, *candidates]
    siblings = {line.region for line in page.lines if line.region.parent is best.parent}
    return [
        best,
        *candidates,
        *(
            region
            for region in siblings
            if (region.tag, region.kind) == (best.tag, best.kind)
        ),
    ]


def _find_low_density_elements(
    page: _LineReader, best: _Element, ratios: np.ndarray, chars: np.ndarray
) -> Iterator[slice]:
    """Yield the line slices of suspected boilerplate elements that are less dense than the main content.

    Elements that start with a heading get a larger tolerance.
    """
    candidates = [
        element
        for element in page.doubtful
        if element.first < element.end and not element.holds(best)
    ]
    content_density = (
        np.average(ratios[best.lines], weights=chars[best.lines]) if candidates else 0
    )
    for element in candidates:
        tolerance = np.log(
            2 * _HINT_FACTOR if page.lines[element.first].heading else _HINT_FACTOR / 2
        )
        if ratios[element.lines].max() < content_density - tolerance:
            yield element.lines


def _find_menus(lines: list[_Line], margins: np.ndarray) -> Iterator[slice]:
    """Yield runs of link-heavy lines whose mean smoothed ratio is below the threshold."""
    link_mask = np.array([line.mostly_links and not line.heading for line in lines])
    for start, end in np.flatnonzero(
        np.diff(link_mask, prepend=False, append=False)
    ).reshape(-1, 2):
        if margins[start:end].sum() < 0:
            yield slice(start, end)


def _find_adjacent_paragraphs(
    lines: list[_Line], eligible: np.ndarray, selected: np.ndarray
) -> Iterator[int]:
    """Yield the line indices of each run of single-line, same-class sibling divs that includes a selected line."""

    def sibling_key(i: int) -> tuple | None:
        region = lines[i].region
        is_paragraph = (
            (region.first, region.end) == (i, i + 1)
            and region.tag == "div"
            and not lines[i].mostly_links
        )
        return (region.parent, region.kind) if is_paragraph else None

    for key, group in groupby(np.flatnonzero(eligible).tolist(), sibling_key):
        if key and selected[run := list(group)].any():
            yield from run


def _find_intro_lines(
    page: _LineReader, eligible: np.ndarray, selected: np.ndarray
) -> range:
    """Return the lines from the headline to content that lacks one, if the headline's region contains that content."""
    content = np.flatnonzero(selected & eligible)
    headlines = [
        i for i in page.headlines if len(content) and i <= content[-1] and eligible[i]
    ]
    intro = range(headlines[-1], content[0]) if headlines else range(0)
    if not intro or any(eligible[i] and page.lines[i].mostly_links for i in intro):
        return range(0)
    return intro if page.lines[intro.start].region.end > intro.stop else range(0)


def extract_page(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page, with one line per block."""
    page = _LineReader()
    for start in range(0, len(html), _FEED_CHARS):
        page.feed(html[start : start + _FEED_CHARS])
    page.close()
    chars = np.array([line.plain_chars for line in page.lines], float)
    is_headline = np.zeros(len(chars) + 1, bool)
    is_headline[page.headlines] = True
    eligible = _non_boilerplate_mask(page, chars, is_headline)
    chars *= eligible
    if not chars.any():
        return ""
    ratios = text_to_tag_ratios(chars, np.array([line.tags for line in page.lines]))
    margins = _threshold_margins(smooth(ratios, sigma), chars)
    # Suspected boilerplate must not raise the threshold for the remaining lines.
    trusted = np.ones(len(chars), bool)
    for element in page.doubtful:
        trusted[element.lines] = False
    dense = margins >= 0
    if page.doubtful and chars[trusted].any():
        dense[trusted] |= (
            _threshold_margins(smooth(ratios[trusted], sigma), chars[trusted]) >= 0
        )

    selected = np.zeros(len(chars), bool)
    for region in (
        regions := _find_content_regions(page, chars * dense, is_headline[:-1])
    ):
        selected[region.lines] = True
    selected[list(_find_adjacent_paragraphs(page.lines, eligible, selected))] = True
    selected[list(_find_intro_lines(page, eligible, selected))] = True
    for lines in (
        *_find_low_density_elements(page, regions[0], ratios, chars),
        *_find_menus(page.lines, margins),
    ):
        selected[lines] = False
    return "\n".join(page.lines[i].text for i in np.flatnonzero(selected & eligible))


def main_text(html: Column | str, sigma: float = 1.0) -> Column:
    """Extract the main text from an HTML column, removing menus, notices, ads, forms, comments and markup.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by
    newlines. Null, empty and boilerplate-only pages return an empty string. Malformed markup is parsed on a
    best-effort basis, and long pages are never truncated. Tied regions are all kept. ``sigma`` is the smoothing
    width, in lines.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page(page, sigma) for page in pages.to_pylist()], pa.string()
        )

    return map_texts(html, extract, "string")
