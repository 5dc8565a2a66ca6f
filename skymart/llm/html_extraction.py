"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR", 2010).

Each line is scored by its ratio of non-link characters to tags. The ratios are smoothed with a Gaussian kernel to
account for neighbouring lines, then clustered into dense and sparse classes. The element with the most dense text
defines the content region, which is expanded to include the article's headings and short lines.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.html_lines import (
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    Line,
    parse_page,
)
from skymart.llm.text import iter_strings, set_default_arrow_batch_size

SMOOTHING_LINES = 1.0

# Container score multiplier, applied once per landmark: a headline, an enclosing article, or a content role/class/id.
_LANDMARK_FACTOR = 4
_BYLINES = 2
_MAX_LINK_SHARE = 0.8


def extract_main_text(pages: DataFrame, sigma: float = SMOOTHING_LINES) -> DataFrame:
    """Add ``text``, the `main_text` of each row's full ``html``, and its length as ``n_chars``.

    Existing columns with those names are overwritten. Null, empty and boilerplate-only pages yield an empty string,
    and malformed markup is parsed on a best-effort basis. Rows are processed independently without a shuffle, so
    duplicates are preserved and empty input produces empty output.
    """
    return pages.withColumn("text", _main_text_column(F.col("html"), sigma)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(html: str, sigma: float = SMOOTHING_LINES) -> str:
    """Return the article's text blocks in page order, one per line. ``sigma`` is the smoothing width in lines."""
    lines, blocks = parse_page(html)
    text_chars = np.array([len(line.text) - line.link_characters for line in lines])
    eligible = ~_boilerplate_mask(lines, blocks, text_chars)
    text_chars = text_chars * eligible
    if not text_chars.any():
        return ""
    # Use a log scale so that one very long paragraph doesn't form its own cluster.
    ratios = np.log1p(text_chars / np.maximum([line.tags for line in lines], 1))
    smoothed = smooth(ratios, sigma)
    dense = smoothed >= min(cluster_threshold(smoothed), smoothed[text_chars > 0].max())
    eligible &= [
        not _is_link_list(line, is_dense) for line, is_dense in zip(lines, dense)
    ]
    return "\n".join(
        lines[i].text
        for i in _find_content_region(lines, blocks, text_chars * dense, eligible)
        if eligible[i]
    )


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at both ends of the page."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the optimal 2-means clustering with the lower centroid fixed at 0.

    Fixing the centroid allows an entire page to be classified as content. Minimising the squared error is equivalent
    to maximising the upper cluster's squared sum divided by its size.
    """
    descending = np.sort(values)[::-1]
    return descending[
        np.argmax(descending.cumsum() ** 2 / np.arange(1, len(values) + 1))
    ]


def _main_text_column(html: Column, sigma: float) -> Column:
    @F.arrow_udf("string")
    def extract_text_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, sigma) for page in iter_strings(pages)], pa.string()
        )

    set_default_arrow_batch_size()
    return extract_text_udf(html)


def _boilerplate_mask(
    lines: list[Line], blocks: list[Element], text_chars: np.ndarray
) -> np.ndarray:
    """Return a mask of lines in boilerplate (menus, ads, comments, etc.), whose text is excluded from scoring."""
    is_heading = np.array([line.holder in HEADING_TAGS for line in lines], bool)
    h1_sums = _prefix_sums([line.holder == "h1" for line in lines])
    char_sums = _prefix_sums(text_chars * ~is_heading)
    in_article = _article_mask(lines, blocks)
    article_sums = _prefix_sums(in_article)

    def is_page_wrapper(block: Element) -> bool:
        """Detect page wrappers that look like boilerplate, such as a page-wide form or a div named after a sidebar."""
        n_h1, n_chars, n_article_lines = (
            s[block.stop] - s[block.start] for s in (h1_sums, char_sums, article_sums)
        )
        return (
            n_h1 > 0
            and 2 * n_chars > char_sums[-1]
            and n_article_lines == article_sums[-1]
        )

    boilerplate = [
        block for block in blocks if block.is_furniture and not is_page_wrapper(block)
    ]
    in_header = _coverage_mask(
        [block for block in boilerplate if block.tag == "header"], len(lines)
    )
    in_other = _coverage_mask(
        [block for block in boilerplate if block.tag != "header"], len(lines)
    )
    return in_other | (in_header & ~(in_article & is_heading))


def _find_content_region(
    lines: list[Line],
    blocks: list[Element],
    dense_chars: np.ndarray,
    eligible: np.ndarray,
) -> range:
    """Return the line range of the article enclosing the highest-scoring container.

    Containers are scored on the dense text they directly contain. If there is no enclosing article, fall back to
    that container and its siblings with the same tag and classes.
    """
    char_counts = Counter()
    for line, n_chars in zip(lines, dense_chars.tolist()):
        char_counts[_shared_container(line)] += (
            0 if line.holder in HEADING_TAGS else n_chars
        )
    h1_sums = _prefix_sums(eligible & [line.holder == "h1" for line in lines])
    in_article = _article_mask(lines, blocks)

    def score_container(container: Element) -> tuple[int, int]:
        has_title = (
            h1_sums[container.stop] > h1_sums[max(container.start - 1 - _BYLINES, 0)]
        )
        landmarks = (
            (has_title and container.tag != "body")
            + int(in_article[container.start])
            + container.is_content
        )
        return char_counts[container] * _LANDMARK_FACTOR**landmarks, landmarks

    best = ancestor = max(char_counts, key=score_container)
    while ancestor:
        if ancestor.tag == "article":
            return range(ancestor.start, ancestor.stop)
        ancestor = ancestor.parent
    signature = (best.parent, best.tag, best.classes)
    parts = [
        best,
        *(
            other
            for other in +char_counts
            if (other.parent, other.tag, other.classes) == signature
        ),
    ]
    span = range(min(part.start for part in parts), max(part.stop for part in parts))
    return _refine_span(span, lines, dense_chars, eligible)


def _refine_span(
    span: range, lines: list[Line], dense_chars: np.ndarray, eligible: np.ndarray
) -> range:
    """Trim the span to its first and last dense lines, then add adjacent text blocks and preceding headings."""
    chars_by_tag = Counter()
    for i in span:
        chars_by_tag[lines[i].holder] += dense_chars[i]
    content_tags = TEXT_BLOCK_TAGS | {
        "td",
        "th",
        max(chars_by_tag, key=chars_by_tag.get),
    }
    candidates = {i for i in span if eligible[i] and lines[i].holder in content_tags}
    anchors = [
        i for i in candidates if dense_chars[i] or lines[i].holder == "h1"
    ] or span
    start, stop = min(anchors), max(anchors) + 1
    while start - 1 in candidates or (
        start > 0 and lines[start - 1].holder in HEADING_TAGS
    ):
        start -= 1
    while stop in candidates:
        stop += 1
    return range(start, stop)


def _shared_container(line: Line) -> Element:
    """Return the nearest multi-line container, article or root. Single-line containers are treated as paragraphs."""
    container = line.container
    while (
        container.stop - container.start == 1
        and container.parent
        and container.tag != "article"
    ):
        container = container.parent
    return container


def _article_mask(lines: list[Line], blocks: list[Element]) -> np.ndarray:
    return _coverage_mask(
        [block for block in blocks if block.tag in ("article", "main")], len(lines)
    )


def _is_link_list(line: Line, is_dense: bool) -> bool:
    """Return whether the line is mostly link text and is neither a heading nor a dense paragraph."""
    is_prose = line.holder in HEADING_TAGS or (line.holder == "p" and is_dense)
    return not is_prose and line.link_characters > _MAX_LINK_SHARE * len(line.text)


def _prefix_sums(values: np.ndarray | list[bool]) -> list[int]:
    return [0, *np.cumsum(values).tolist()]


def _coverage_mask(blocks: list[Element], line_count: int) -> np.ndarray:
    deltas = np.zeros(line_count + 1, int)
    for block in blocks:
        deltas[block.start] += 1
        deltas[block.stop] -= 1
    return deltas[:-1].cumsum() > 0
