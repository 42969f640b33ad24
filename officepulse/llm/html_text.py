"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

A streaming parser splits a page into lines at block tags, so minified pages work too. Each line's
text-to-tag ratio is smoothed with a Gaussian kernel and weighted by its region's markup, and the
ratios are split into two clusters. Regions with lines in the upper cluster are the main content.
Tag and class names only adjust the weights; the clustering determines what is content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, make_valid_utf8

from officepulse.llm.corpus import IRREGULAR_SPACE, text_or_empty
from officepulse.workspace import ensure_parallelism

SMOOTHING_SIGMA = 1.0
# Cap on characters per tag: at this ratio a line is prose, and extra length should not add density.
PROSE_RATIO = 200
# Ratio multiplier for boilerplate regions, and the maximum multiplier for an article.
FURNITURE_WEIGHT, ARTICLE_WEIGHT = 0.01, 16

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ARTICLE_TAGS = {"main", "article"}
_CONTAINER_TAGS = set("body center div section td".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = _ARTICLE_TAGS | _CONTAINER_TAGS | _HEADING_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= set(
    "address blockquote br caption dd details dl dt fieldset figcaption figure hr li ol p pre "
    "summary table th tr ul".split()
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    "tr": {"tr"},
}

# A class, id or role marks boilerplate if it has a boilerplate word and no word outside these sets.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation "
    "newsletter notice popup promo related replies reply responses share sharing sidebar social "
    "sponsor sponsored subscribe".split()
)
_LAYOUT_WORDS = set(
    "area article articles bar block body bottom box buttons col container entry form global icons "
    "inline inner item items left links list main page panel post posts primary reader right "
    "secondary section signup site slot stories text thread top unit user widget wrap "
    "wrapper".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LETTER_OR_DIGIT = re.compile(r"[^\W_]")
_SPACE = re.compile(IRREGULAR_SPACE)


@dataclass(eq=False)
class _Region:
    """An article, a boilerplate section, or a container outside any article.

    After :func:`_assign_region_weights`, ``chars`` and ``has_headline`` include nested
    non-boilerplate regions.
    """

    parent: _Region | None = None
    is_article: bool = False
    is_furniture: bool = False
    in_article: bool = False
    has_headline: bool = False
    chars: int = 0
    weight: float = 1.0


class _Element(NamedTuple):
    """An open element. ``block`` is the stack index of its nearest block, which may be itself."""

    tag: str
    block: int
    region: _Region
    is_unread: bool
    in_link: bool


class _Line(NamedTuple):
    """A parsed line. ``bare_links`` is its link count if it is mostly link text, otherwise 0."""

    text: str
    ratio: float
    region: _Region
    bare_links: int
    is_heading: bool


class _LineParser(HTMLParser):
    """Convert parser events to lines, tracking open elements and regions without building a DOM.

    Text in scripts, styles and hidden elements is ignored, and link text is excluded from ratios.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.regions = [_Region()]
        self._open = [_Element("", 0, self.regions[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._start_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._open[self._open[-1].block].tag, ()
            ):
                self._close(self._open[self._open[-1].block].tag)
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1
        self._tags += 1
        self._links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unread:
            self._parts.append(data)
            if not element.in_link:
                self._plain_parts.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _element(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        region = parent.region
        is_ignored = tag in _IGNORED_TAGS or "hidden" in attrs
        is_boilerplate = _is_boilerplate(tag, attrs, region.in_article)
        is_article = (
            tag in _ARTICLE_TAGS or attrs.get("role") in _ARTICLE_TAGS
        ) and not is_boilerplate
        if (
            is_boilerplate
            or is_article
            or (tag in _CONTAINER_TAGS and not region.in_article)
        ):
            self._end_line()
            region = _Region(
                region, is_article, is_boilerplate, is_article or region.in_article
            )
            self.regions.append(region)
        region.has_headline |= tag == "h1"
        return _Element(
            tag,
            len(self._open) if tag in _BLOCK_TAGS or is_ignored else parent.block,
            region,
            parent.is_unread or is_ignored,
            parent.in_link or (tag == "a" and "href" in attrs),
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if there is one, and everything inside it."""
        while self._open_tags[tag]:
            if self._open[-1].region is not self._open[-2].region:
                self._end_line()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _start_line(self) -> None:
        self._parts, self._plain_parts, self._tags, self._links = [], [], 0, 0

    def _end_line(self) -> None:
        text = _join_and_normalize(self._parts)
        if text or self._tags:
            region = self._open[-1].region
            plain_text = (
                text
                if self._plain_parts == self._parts
                else _join_and_normalize(self._plain_parts)
            )
            region.chars += len(plain_text)
            is_heading = self._open[self._open[-1].block].tag in _HEADING_TAGS
            is_link_heavy = 2 * len(plain_text) < len(text) and not is_heading
            is_link_heavy = is_link_heavy and not (
                region.in_article and _LETTER_OR_DIGIT.search(plain_text)
            )
            ratio = min(len(plain_text) / max(self._tags, 1), PROSE_RATIO)
            self.lines.append(
                _Line(
                    text, ratio, region, is_link_heavy * max(self._links, 1), is_heading
                )
            )
        self._start_line()


def _join_and_normalize(parts: list[str]) -> str:
    return _SPACE.sub(" ", "".join(parts)).strip(" ") if parts else ""


def _is_boilerplate(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    is_article_header = tag == "header" and in_article
    if tag in _BOILERPLATE_TAGS and not is_article_header:
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    for name in " ".join(
        attrs.get(key) or "" for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in _NAME_WORD.findall(name)} - _LAYOUT_WORDS
        if words and words <= _BOILERPLATE_WORDS:
            return True
    return False


def _assign_region_weights(regions: list[_Region]) -> None:
    """Set each region's weight from its markup and its share of the page's text.

    A region with a headline and most of the page's text is treated as a wrapper even if marked as
    boilerplate. An article's weight grows with its share of the non-boilerplate text, so a teaser
    gets almost no boost.
    """
    root, *descendants = regions
    total_chars = sum(region.chars for region in regions)
    for region in reversed(descendants):
        region.is_furniture &= not (
            region.has_headline and 2 * region.chars > total_chars
        )
        if not region.is_furniture:
            region.parent.chars += region.chars
            region.parent.has_headline |= region.has_headline
    for region in descendants:
        region.weight = region.parent.weight
        if region.is_furniture:
            region.weight = min(region.weight, 1) * FURNITURE_WEIGHT
        elif region.is_article and region.weight >= 1:
            region.weight *= (
                1 + (ARTICLE_WEIGHT - 1) * (region.chars / max(root.chars, 1)) ** 2
            )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the midpoint of the optimal 2-means centroids, found by evaluating every split."""
    if len(values) < 2:
        return float(values[0])
    prefix_sums = np.cumsum(np.sort(values))
    n_lower = np.arange(1, len(values))
    n_upper = len(values) - n_lower
    lower_means = prefix_sums[:-1] / n_lower
    upper_means = (prefix_sums[-1] - prefix_sums[:-1]) / n_upper
    best_split = np.argmax(n_lower * n_upper * (upper_means - lower_means) ** 2)
    return min((lower_means[best_split] + upper_means[best_split]) / 2, values.max())


def upper_cluster_indices(
    ratios: np.ndarray, weights: np.ndarray, sigma: float
) -> np.ndarray:
    """Return dense line indices by clustering the square roots of the smoothed, weighted ratios.

    A line that reaches the upper cluster only through smoothing needs a dense line on both sides.
    This keeps short paragraphs but excludes ads next to the text.
    """
    text_indices = np.flatnonzero(ratios)
    if not len(text_indices):
        return text_indices
    smoothed = np.sqrt(weights * smooth(ratios, sigma))
    line_scores = np.minimum(np.sqrt(weights * ratios), smoothed)[text_indices]
    threshold = min(cluster_threshold(smoothed), line_scores.max())
    is_dense = np.concatenate([[False], line_scores >= threshold, [False]])
    has_dense_context = (
        (smoothed[text_indices] >= threshold) & is_dense[:-2] & is_dense[2:]
    )
    return text_indices[is_dense[1:-1] | has_dense_context]


def _find_dense_lines(lines: list[_Line], sigma: float) -> list[_Line]:
    """Return the dense lines. An all-boilerplate page has none unless it has continuous prose."""
    ratios = np.array([line.ratio for line in lines], float)
    weights = np.array([line.region.weight for line in lines], float)
    if (
        not ratios.any()
        or max((weights * np.maximum(smooth(ratios, sigma), 1))[ratios > 0]) < 1
    ):
        return []
    return [lines[index] for index in upper_cluster_indices(ratios, weights, sigma)]


def main_text(html: str, sigma: float = SMOOTHING_SIGMA) -> str:
    """Return the text blocks of a page's content regions, in page order and joined by one space.

    A region is content if it has a dense line. Its short paragraphs and a heading directly above it
    are kept. Menus are dropped: runs of bare links, and any bare link outside an article.
    """
    parser = _LineParser()
    # The parser may raise on a marked section, which browsers treat as a comment.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    _assign_region_weights(parser.regions)
    content_regions = {line.region for line in _find_dense_lines(parser.lines, sigma)}
    sentinel = _Line("", 0, _Region(), 0, False)
    blocks, prev_links = [], 0
    for line, next_line in pairwise(
        [*(line for line in parser.lines if line.text), sentinel]
    ):
        adjacent_links = prev_links + line.bare_links + next_line.bare_links
        is_menu = line.bare_links and (adjacent_links > 1 or not line.region.in_article)
        precedes_untitled_child = (
            next_line.region.parent is line.region and not next_line.region.has_headline
        )
        is_title = (
            line.is_heading
            and precedes_untitled_child
            and next_line.region in content_regions
        )
        if is_title or (line.region in content_regions and not is_menu):
            blocks.append(line.text)
        prev_links = line.bare_links
    return " ".join(blocks)


def extract_main_text(pages: DataFrame, sigma: float = SMOOTHING_SIGMA) -> DataFrame:
    """Return each page's ``page_id``, ``url``, the :func:`main_text` of its ``html`` and ``n_chars``.

    Pages are parsed independently and in full, without a shuffle. Null, empty and text-free pages
    produce an empty ``text``, and malformed markup is parsed on a best-effort basis. IDs and URLs
    pass through even if null or duplicated. Empty input returns no rows.

    Args:
        sigma: the standard deviation of the smoothing kernel, in lines.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), sigma) for html in batch["text"]]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    markup = pages.select(
        "page_id", "url", make_valid_utf8(text_or_empty("html")).alias("text")
    )
    extracted = ensure_parallelism(markup).mapInArrow(extract, markup.schema)
    return extracted.withColumn("n_chars", length("text").cast("long"))
