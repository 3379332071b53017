"""Extract the main text of web pages using the line-block distribution algorithm (Chen, 2010).

After stripping markup, line lengths are summed over a sliding window to measure text density. The article starts
where the density rises sharply and ends where it drops to zero. Boilerplate hints in the markup only lower the
density: an element that contains the main text region is kept regardless of its tag or attributes.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tablesmith.llm.html_lines import PLAIN, BoilerplateRegion, Line, extract_lines
from tablesmith.llm.pieces import decode_texts, text_bytes

WINDOW_LINES = 3
SURGE_THRESHOLD_CHARS = 80

# Score multiplier, applied once for text inside an article element and again for text under the page title.
EMPHASIS = 8
TITLE_TAGS = ("h1", "h2")

# Minimum length, relative to the main region, for a dense region in a sibling container to continue the article.
CONTINUATION_RATIO = 0.3


class TextRegion(NamedTuple):
    """A contiguous region of nonzero text density, with its line indices (``numbers``), lines and peak density."""

    numbers: list[int]
    lines: list[Line]
    peak: float

    @property
    def length(self) -> float:
        return sum(line.length for line in self.lines)

    @property
    def home(self) -> Line:
        """The longest line, used as the anchor that locates the region in the page."""
        return max(self.lines, key=lambda line: line.length)

    @property
    def has_title(self) -> bool:
        return any(line.is_title for line in self.lines)


def find_text_regions(lines: list[Line], window: int) -> list[TextRegion]:
    """Sum line lengths over a sliding window and split the page wherever the sum drops to zero."""
    density = np.convolve([0, *(line.length for line in lines), 0], np.ones(window))
    regions = []
    for start, stop in np.flatnonzero(np.diff(density > 0)).reshape(-1, 2).tolist():
        indices = [i for i, line in enumerate(lines[start:stop], start) if line.length]
        regions.append(
            TextRegion(
                indices, [lines[i] for i in indices], density[start : stop + 1].max()
            )
        )
    return regions


def _remove_boilerplate(lines: list[Line], window: int, min_density: int) -> list[Line]:
    """Find the top-scoring text region after weighting, and blank all boilerplate regions that do not enclose it."""

    def is_article_candidate(region: TextRegion) -> bool:
        boilerplate = region.home.box
        is_dense = region.peak >= min_density * boilerplate.weight
        if boilerplate.outer is None or region.home.in_article:
            return True
        if boilerplate.weight <= PLAIN:
            return is_dense and region.has_title
        return is_dense or any(line.heading for line in region.lines)

    def score_region(region: TextRegion) -> float:
        has_title = any(line.heading in TITLE_TAGS for line in region.lines)
        return region.length * EMPHASIS ** (region.home.in_article + has_title)

    weighted = [
        (
            line._replace(length=line.length * line.box.weight)
            if line.box.weight < 1
            else line
        )
        for line in lines
    ]
    candidates = list(filter(is_article_candidate, find_text_regions(weighted, window)))
    boilerplate, enclosing_ids = (
        max(candidates, key=score_region).home.box
        if candidates
        else BoilerplateRegion()
    ), set()
    while boilerplate:
        enclosing_ids.add(boilerplate.number)
        boilerplate = boilerplate.outer
    return [line if line.box.number in enclosing_ids else Line() for line in lines]


def _find_article_link_lines(
    lines: list[Line], indices: list[int], window: int
) -> list[int]:
    """Return the indices of link-only lines within the article's line range and containers.

    Outside an article element, a run of ``window`` or more link-only lines is treated as a menu and excluded.
    """
    containers = {lines[i].container for i in indices}
    in_article = lines[indices[-1]].in_article
    line_range = range(
        indices[0], min(indices[-1] + (window if in_article else 0), len(lines))
    )
    runs = groupby(
        (i for i in line_range if lines[i].text), lambda i: not lines[i].length
    )
    link_runs = (list(run) for is_link, run in runs if is_link)
    link_indices = (
        i for run in link_runs if in_article or len(run) < window for i in run
    )
    return [i for i in link_indices if lines[i].container in containers]


def _find_title_containers(lines: list[Line], min_body_length: int) -> set[int]:
    """Return the containers with a title but little text of their own, whose body text is in their children."""
    body_lengths = Counter()
    for line in lines:
        body_lengths[line.container] += 0 if line.is_title else line.length
    return {
        line.container
        for line in lines
        if line.is_title and body_lengths[line.container] < min_body_length
    }


def extract_article_lines(
    lines: list[Line],
    window: int = WINDOW_LINES,
    min_density: int = SURGE_THRESHOLD_CHARS,
) -> list[Line]:
    """Return the article's lines, from its first text region to its last.

    The main region is the top-scoring one that reaches ``min_density``; if none does, the page's peak density is
    used as the threshold. An image or ad can drop the density to zero mid-article, so the article is extended to
    regions in the same container and in siblings with the same signature.
    """
    lines = _remove_boilerplate(lines, window, min_density)
    regions = find_text_regions(lines, window)
    title_containers = _find_title_containers(lines, min_density)
    if not regions:
        return []

    def get_boost(region: TextRegion) -> int:
        return EMPHASIS ** (
            region.home.in_article
            + (region.has_title or region.home.kind.parent in title_containers)
        )

    threshold = min(
        min_density, max(region.peak * get_boost(region) for region in regions)
    )
    candidates = (
        region for region in regions if region.peak * get_boost(region) >= threshold
    )
    main = max(candidates, key=lambda region: region.length * get_boost(region))
    anchor = main.home
    min_continuation_length = CONTINUATION_RATIO * main.length
    is_complete = main.has_title
    containers = {anchor.container} | ({anchor.kind.parent} & title_containers)

    def matches_container(region: TextRegion) -> bool:
        return region.home.container in containers or region.home.kind == anchor.kind

    def is_continuation(region: TextRegion) -> bool:
        if region.home.container in containers or (
            anchor.kind.classes and anchor.kind.parent in title_containers
        ):
            return matches_container(region)
        has_enough_text = (
            region.peak >= threshold and region.length >= min_continuation_length
        )
        return (
            matches_container(region)
            and has_enough_text
            and bool(anchor.kind.classes or not is_complete)
        )

    positions = [i for i, region in enumerate(regions) if is_continuation(region)]
    indices = [
        i
        for region in filter(
            matches_container, regions[positions[0] : positions[-1] + 1]
        )
        for i in region.numbers
    ]
    article = [
        lines[i]
        for i in sorted(indices + _find_article_link_lines(lines, indices, window))
    ]
    has_title = any(line.is_title for line in article) or (
        anchor.in_article and article[0].heading in TITLE_TAGS
    )
    if positions[0] and not has_title:
        return [
            line for line in regions[positions[0] - 1].lines if line.is_title
        ] + article
    return article


def extract_main_text(
    html: Column | str,
    window: int = WINDOW_LINES,
    min_density: int = SURGE_THRESHOLD_CHARS,
) -> Column:
    """Extract the article from each full HTML page, without boilerplate, as blocks separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and textless pages
    return an empty string, and text without markup becomes a single block. Ties between regions go to the first.
    Pages of any length are processed one at a time, and no other column is read.
    """

    @arrow_udf("string")
    def extract_articles(pages: pa.Array) -> pa.Array:
        articles = (
            extract_article_lines(extract_lines(page), window, min_density)
            for page in decode_texts(pages)
        )
        return pa.array(
            ("\n\n".join(line.text for line in lines) for lines in articles),
            pa.string(),
            size=len(pages),
        )

    return extract_articles(text_bytes(html))
