"""Main text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line's character count is divided by its tag count. Link text counts as markup, as does
anything the page marks as a menu, advert, form or comment. The ratios are smoothed with a Gaussian
kernel and clustered into a dense and a sparse group. The element with the most dense text is
selected as the content region, along with siblings that have the same tag and classes. Regions are
extracted in full, with their headline, so that short paragraphs are not lost.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from transitlake.llm.arrays import lengths_to_offsets, iter_text_chunks
from transitlake.llm.html_lines import Element, Line, parse_lines

_SIGMA_LINES = 1.0
_RADIUS = 3
_KERNEL = np.exp(-0.5 * (np.arange(-_RADIUS, _RADIUS + 1) / _SIGMA_LINES) ** 2)

# Region score multiplier, applied once if the region has the headline and once if it is an article.
_LANDMARK_WEIGHT = 4
_MAX_HEADLINE_DISTANCE_LINES = 3
_MIN_REGION_SHARE = 0.25

_LINK_LIST_MAX_PLAIN_TEXT_RATIO = 0.2
_MULTI_LINK_TAG_THRESHOLD = 8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from `html`, returning `page_id`, `url`, `text` and `n_chars` per row.

    Character references are decoded, whitespace within a block collapses to one space, and blocks
    are separated by a blank line. Null, empty or boilerplate-only pages yield empty text. Malformed
    HTML is parsed on a best-effort basis. Duplicate rows are kept, and other columns are not read.
    """
    selected = pages.select("page_id", "url", "html")
    schema = selected.withColumnRenamed("html", "text").schema
    texts = selected.mapInArrow(_extract_batches, schema)
    return texts.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str | None) -> str:
    """Extract the main text of a single page."""
    lines = parse_lines(html or "")
    eligible = _candidate_line_mask(lines)
    char_counts = np.array([line.plain_characters for line in lines]) * eligible
    if not char_counts.any():
        return ""
    density = gaussian_smooth(np.log1p(char_counts / [line.tags for line in lines]))
    threshold = min(cluster_threshold(density), density[char_counts > 0].max())
    headline_indices = [
        idx for idx in np.flatnonzero(eligible) if lines[idx].element.tag == "h1"
    ]
    selected = (
        _select_content_regions(
            lines, char_counts * (density >= threshold), headline_indices
        )
        & eligible
    )
    return "\n\n".join(
        lines[idx].text for idx in np.flatnonzero(selected & ~_link_list_mask(lines))
    )


def gaussian_smooth(ratios: np.ndarray) -> np.ndarray:
    """Smooth the ratios with a Gaussian-weighted moving average."""
    sums = np.convolve(ratios, _KERNEL)
    weights = np.convolve(np.ones(len(ratios)), _KERNEL)
    return (sums / weights)[_RADIUS:-_RADIUS]


def cluster_threshold(density: np.ndarray) -> float:
    """Return the k-means (k=2) decision boundary, with the sparse centroid fixed at zero.

    Fixing the centroid prevents a page that is all content from being split in two.
    """
    threshold = 0.0
    while (next_threshold := density[density >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _candidate_line_mask(lines: Sequence[Line]) -> np.ndarray:
    """Flag candidate lines, excluding boilerplate and lines outside a credible declared article."""
    char_offsets = lengths_to_offsets([line.plain_characters for line in lines])
    landmark_offsets = lengths_to_offsets(
        [_is_landmark(line.element) for line in lines]
    )

    def is_page_wrapper(suspect: Element) -> bool:
        has_most_text = (
            2 * (char_offsets[suspect.end] - char_offsets[suspect.first])
            > char_offsets[-1]
        )
        return (
            has_most_text
            and landmark_offsets[suspect.end] > landmark_offsets[suspect.first] == 0
        )

    def is_eligible(line: Line) -> bool:
        element = line.element
        if element.is_furniture or (element.in_article_header and not line.is_heading):
            return False
        return element.suspect is None or is_page_wrapper(element.suspect)

    eligible = np.array([is_eligible(line) for line in lines], bool)
    in_article = eligible & np.array(
        [line.element.article is not None for line in lines], bool
    )
    char_counts = np.diff(char_offsets)
    has_enough_text = char_counts @ in_article >= _MIN_REGION_SHARE * (
        char_counts @ eligible
    )
    return (
        in_article
        if has_enough_text or np.diff(landmark_offsets) @ in_article
        else eligible
    )


def _is_landmark(element: Element) -> bool:
    """Return whether the element is an `<h1>` or is inside the page's `<main>` element."""
    return element.tag == "h1" or (
        element.article is not None and element.article.tag == "main"
    )


def _select_content_regions(
    lines: Sequence[Line],
    dense_char_counts: np.ndarray,
    headline_indices: Sequence[int],
) -> np.ndarray:
    """Return a line mask for the top-scoring region, its matching siblings and its headline."""
    weights: Counter[Element] = Counter()
    for idx in np.flatnonzero(dense_char_counts):
        weights[_find_enclosing_region(lines[idx].element)] += dense_char_counts[idx]
    headline_regions = {
        _find_enclosing_region(lines[idx].element) for idx in headline_indices
    }
    headline_above = {
        idx + n + 1: idx
        for idx in headline_indices
        for n in range(_MAX_HEADLINE_DISTANCE_LINES)
    }

    def score_region(region: Element) -> int:
        num_landmarks = (
            region in headline_regions or region.first in headline_above
        ) + (region.tag == "article")
        return weights[region] * _LANDMARK_WEIGHT**num_landmarks

    main_region = max(weights, key=score_region)
    selected = np.zeros(len(lines), bool)
    sibling_key = attrgetter("parent", "tag", "classes")
    has_distinctive_markup = (
        main_region.classes is not None or main_region.tag == "section"
    )
    min_score = (
        0 if has_distinctive_markup else _MIN_REGION_SHARE * score_region(main_region)
    )
    for region in weights:
        if (
            sibling_key(region) == sibling_key(main_region)
            and score_region(region) >= min_score
        ):
            selected[region.first : region.end] = True
    if (
        main_region not in headline_regions
        and (start := int(selected.argmax())) in headline_above
    ):
        selected[headline_above[start] : start] = True
    return selected


def _find_enclosing_region(element: Element) -> Element:
    """Return the element's declared article, or else its nearest multi-line container."""
    region = element.article or element.container
    while element.article is None and region.end - region.first == 1 and region.parent:
        region = region.parent.container
    return region


def _link_list_mask(lines: Sequence[Line]) -> np.ndarray:
    """Flag lines that are mostly links. An isolated single-link paragraph is kept as a citation."""
    is_link_heavy = np.zeros(len(lines) + 2, bool)
    is_link_container = np.zeros(len(lines), bool)
    for idx, line in enumerate(lines):
        if line.plain_characters < _LINK_LIST_MAX_PLAIN_TEXT_RATIO * len(line.text):
            is_link_heavy[idx + 1] = not line.is_heading
            is_link_container[idx] = (
                line.tags >= _MULTI_LINK_TAG_THRESHOLD or line.element.tag == "div"
            )
    return is_link_heavy[1:-1] & (
        is_link_heavy[:-2] | is_link_heavy[2:] | is_link_container
    )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, "html"):
        texts = pa.array(map(main_text, chunk["html"].to_pylist()), pa.string())
        yield chunk.drop_columns("html").append_column("text", texts)
