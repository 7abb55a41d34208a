"""Extract the main text of web pages by minimum-cut labelling of their text blocks.

A classifier assigns each block log-odds of being content, which become the capacity of its source
or sink edge. Consecutive and sibling blocks are connected by edges whose capacity decreases with
DOM tree distance. The minimum cut is then the optimal labelling of the whole page: a short line
inside an article is kept, while a long teaser inside a list of links is dropped.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, length, xxhash64

from coursepulse.llm.batches import map_rows
from coursepulse.llm.corpus import sample_by_hash, whole_text
from coursepulse.llm.factorization import sigmoid
from coursepulse.llm.html_blocks import (
    ARTICLE,
    BODY,
    BOILERPLATE,
    HEADING_TAGS,
    UNMARKED,
    Block,
    Element,
    extract_text_blocks,
)
from coursepulse.llm.mincut import min_cut_labels

# Classifier features and their prior weights, which apply before any training.
PRIOR_WEIGHTS = {
    "constant": -4.0,
    "log_length": 0.3,
    "link_density": -6.0,
    "ends_sentence": 0.5,
    "is_heading": 1.0,
    "siblings_share": 1.5,
    "is_in_main_region": 4.0,
    "is_notice": -3.0,
}
PRIOR_STRENGTH = 0.02
BLOCKS_PER_SAMPLE_PAGE = 50
# Common prefixes of cookie notices in English, German, French and Spanish.
COOKIE_NOTICE_PATTERN = re.compile(
    r"(?:we|this (?:web)?site|wir|diese (?:web)?se?ite|nous|ce site|este sitio|utilizamos)"
    r" (?:\w++ ){0,3}cookies",
    re.IGNORECASE,
)

# Weights of a block's non-link text in the scores of its parent, grandparent and great-grandparent.
# The bonus multiplies the score of the element containing both the headline and the lead paragraph,
# the first later block with at least LEAD_CHARS non-link characters.
ANCESTOR_WEIGHTS = (1.0, 0.55, 0.15)
HEADLINE_BONUS = 4.0
LEAD_CHARS = 50

# Clipping bounds for the classifier's log-odds, and the markup-based adjustments added to them.
TEXT_SCORE_BOUNDS = (-8.0, 4.0)
ZONE_SCORES = {UNMARKED: 0.0, BOILERPLATE: -12.0, BODY: 1.0, ARTICLE: 3.0}
OUTSIDE_ARTICLE_SCORE = -5.0
SMOOTHNESS = 2.0
MAX_TREE_DISTANCE = 8
CAPACITY_UNITS = 1000


def _is_notice(block: Block) -> bool:
    return "©" in block.text or bool(COOKIE_NOTICE_PATTERN.match(block.text))


def _ancestors(element: Element) -> Iterator[Element]:
    while element := element.container:
        yield element


def _find_headline(blocks: list[Block]) -> tuple[int, Element | None]:
    """Return the headline's index and its lowest common ancestor with the lead paragraph.

    Headings that are links or are followed by a link are skipped as likely site names.
    """
    headline_idx = len(blocks)
    for i, block in enumerate(blocks):
        if block.zone == BOILERPLATE:
            continue
        if i > headline_idx and block.prose >= LEAD_CHARS:
            common_ancestors = (
                node
                for node in _ancestors(block.element)
                if headline_idx in node.blocks
            )
            return headline_idx, next(common_ancestors, None)
        if block.is_headline and all(
            nearby.link_density < 0.5 for nearby in blocks[i : i + 2]
        ):
            headline_idx = i
    return headline_idx, None


def _find_main_region(blocks: list[Block]) -> set[int]:
    """Return the block indices of the most text-dense element, extended to the headline above."""
    candidates = {
        i: block for i, block in enumerate(blocks) if block.zone != BOILERPLATE
    }
    headline_idx, lead_container = _find_headline(blocks)
    scores: Counter[Element] = Counter()
    for block in candidates.values():
        for weight, element in zip(ANCESTOR_WEIGHTS, _ancestors(block.element)):
            scores[element] += (
                weight
                * block.prose
                * (HEADLINE_BONUS if element is lead_container else 1)
            )
    if not scores:
        return set(candidates)
    best = max(scores, key=scores.get)
    for ancestor in islice(_ancestors(best), 2):
        if (
            headline_idx < best.blocks.start
            and ancestor.blocks.start == headline_idx > 0
        ):
            best = ancestor
    if 0 in best.blocks and len(blocks) - 1 in best.blocks and best.zone == UNMARKED:
        # The element spans the whole page, so restrict the region to its direct children.
        return {i for i, block in candidates.items() if block.element.container is best}
    return {
        i
        for i in candidates
        if i in best.blocks or i == headline_idx == best.blocks.start - 1
    }


def _extract_features(blocks: list[Block], main_region: set[int]) -> np.ndarray:
    """Return a feature matrix with one row per block and columns in ``PRIOR_WEIGHTS`` order."""
    prose_chars: Counter[Element | None] = Counter()
    for block in blocks:
        prose_chars[block.element.container] += block.prose
    totals = (
        prose_chars[block.element.container]
        for block in blocks
        if block.zone != BOILERPLATE
    )
    max_prose_chars = max(totals, default=0) or math.inf
    rows = [
        (
            1.0,
            math.log(len(block.text)),
            block.link_density,
            block.text[-1] in ".!?…。！？",
            block.element.tag in HEADING_TAGS,
            min(prose_chars[block.element.container] / max_prose_chars, 1.0),
            i in main_region,
            _is_notice(block),
        )
        for i, block in enumerate(blocks)
    ]
    return np.array(rows, float).reshape(-1, len(PRIOR_WEIGHTS))


def _score_blocks(blocks: list[Block], weights: np.ndarray) -> list[int]:
    """Score each block. Only the main region's outermost articles count as the main article."""
    main_region = _find_main_region(blocks)
    articles = {blocks[i].element.article for i in main_region} - {None}
    min_depth = min((article.depth for article in articles), default=None)
    articles = {article for article in articles if article.depth == min_depth}
    log_odds = np.clip(
        _extract_features(blocks, main_region) @ weights, *TEXT_SCORE_BOUNDS
    )
    for i, block in enumerate(blocks):
        is_outside = block.element.article not in (articles or {None})
        log_odds[i] += min(
            ZONE_SCORES[block.zone], OUTSIDE_ARTICLE_SCORE if is_outside else math.inf
        )
    return np.rint(log_odds * CAPACITY_UNITS).astype(int).tolist()


def _tree_distance(a: Element, b: Element) -> int:
    """Return the path length between two elements, capped at ``MAX_TREE_DISTANCE``."""
    for distance in range(MAX_TREE_DISTANCE):
        if a is b:
            return distance
        a, b = (a.container, b) if a.depth > b.depth else (a, b.container)
    return MAX_TREE_DISTANCE


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges linking each block to its predecessor and, if different, its previous sibling."""
    max_capacity = SMOOTHNESS * CAPACITY_UNITS
    last_child_by_parent: dict[Element | None, int] = {}
    for i, block in enumerate(blocks):
        if i:
            distance = _tree_distance(blocks[i - 1].element, block.element)
            yield i - 1, i, round(max_capacity / max(distance - 1, 1) ** 2)
        if (
            sibling_idx := last_child_by_parent.get(block.element.container, i)
        ) < i - 1:
            yield sibling_idx, i, round(max_capacity / 2)
        last_child_by_parent[block.element.container] = i


def main_text(
    html: str, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> str:
    """Return the text of the blocks that the minimum cut labels as content, one per line."""
    blocks = extract_text_blocks(html)
    labels = min_cut_labels(
        _score_blocks(blocks, np.array(weights)), _build_block_edges(blocks)
    )
    return "\n".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def _sample_labelled_blocks(html: str) -> list[list[float]]:
    """Return the label and features for an evenly spaced sample of blocks labelled by markup."""
    blocks = extract_text_blocks(html)
    rows = [
        [float(block.zone == ARTICLE), *features]
        for block, features in zip(
            blocks, _extract_features(blocks, _find_main_region(blocks)).tolist()
        )
        if block.zone in (ARTICLE, BOILERPLATE)
    ]
    has_both_classes = len({row[0] for row in rows}) == 2
    return (
        rows[:: math.ceil(len(rows) / BLOCKS_PER_SAMPLE_PAGE)]
        if has_both_classes
        else []
    )


def fit_block_classifier(pages: DataFrame, max_pages: int = 1000) -> list[float]:
    """Fit logistic regression weights on blocks from at most ``max_pages`` distinct pages.

    Labels come from pages that mark up both their article and their boilerplate, so the model can
    generalise to pages that do not. Returns the prior weights if there are no such pages.
    """
    hashed_df = pages.select(whole_text("html").alias("html")).withColumn(
        "draw", xxhash64("html")
    )
    sample_df = sample_by_hash(hashed_df, max_pages).distinct()
    blocks = map_rows(
        lambda: _sample_labelled_blocks, "array<array<double>>", col("html")
    )
    rows = np.array([row[0] for row in sample_df.select(explode(blocks)).collect()])
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    if len(rows):
        rows = rows[np.lexsort(rows.T)]
        labels, features = rows[:, 0], rows[:, 1:]
        # Newton's method with a fixed upper bound on the Hessian, so steps cannot overshoot.
        hessian_bound = features.T @ features / (
            4 * len(rows)
        ) + PRIOR_STRENGTH * np.eye(len(prior))
        for _ in range(100):
            gradient = features.T @ (sigmoid(features @ weights) - labels) / len(rows)
            gradient += PRIOR_STRENGTH * (weights - prior)
            weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights.tolist()


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` for each row, without a shuffle.

    If ``weights`` is omitted, a classifier is fitted on ``pages``. Each page is parsed in full, and
    malformed HTML is tolerated. Null, empty and boilerplate-only pages produce an empty string, and
    blocks tied between content and boilerplate are dropped. Duplicate rows and rows with a null id
    are processed like any other. Other columns are ignored. Empty input produces an empty result.
    """
    weights = tuple(fit_block_classifier(pages) if weights is None else weights)
    text = map_rows(
        lambda: partial(main_text, weights=weights), "string", whole_text("html")
    )
    extracted_df = pages.select("page_id", "url", text.alias("text"))
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))
