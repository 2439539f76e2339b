"""Main text extraction (boilerplate removal) for web pages, using a minimum cut over each page's blocks.

Each block's log odds of being content, based on its markup and a text classifier, set the capacity of its edge to
the source or sink. Adjacent blocks and DOM siblings are connected by smoothness edges that penalise giving them
different labels. As a result, a short line inside an article is kept and an isolated paragraph among ads is dropped.

Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from operator import mul

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from shelfline.llm.arrays import from_list_array
from shelfline.llm.learning import fit_logistic
from shelfline.llm.mincut import min_cut_source_side
from shelfline.llm.page_blocks import HEADING_TAGS, Block, Element, parse_blocks
from shelfline.llm.tasks import Chunks, Columns, map_chunks

# Default classifier weights: bias, log length, link density and sentence-ending punctuation.
PRIOR_WEIGHTS = (-3.0, 0.8, -6.0, 0.5)
# Classifier log odds are clipped to this range so that they can override weak markup signals but not strong ones.
TEXT_LOG_ODDS_RANGE = (-6.0, 3.0)

# Log odds from markup.
IN_ARTICLE = 4.0
OUTSIDE_ARTICLE = -4.5
IN_CONTENT = 0.5
IN_FURNITURE = -12.0
IN_HEADER = -9.0
HEADLINE = 6.0
# Cut costs between a block and the next block (when they are siblings), and between a block and its previous sibling.
ADJACENT, SIBLING = 1.0, 0.4

_UNITS_PER_NAT = 100
_MAX_TREE_DISTANCE = 8


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Extract the main ``text`` from each row's ``html``, returned with ``page_id``, ``url``, ``n_blocks`` and ``n_kept``.

    The text consists of the content blocks in page order, separated by blank lines. Within a block, character references
    are decoded and whitespace is collapsed. Malformed HTML is parsed on a best-effort basis. Null, empty and
    boilerplate-only pages produce an empty text. Every input row produces an output row, even if its id is null or duplicated.
    """
    input_df = pages.selectExpr(
        "CAST(page_id AS long)", "CAST(url AS string)", "CAST(html AS string)"
    )
    schema = "page_id long, url string, text string, n_blocks long, n_kept long"
    return map_chunks(
        input_df, partial(_extract_text_chunks, tuple(weights)), schema, column="html"
    )


def train_block_classifier(
    pages: DataFrame, max_pages: int = 2000, max_blocks: int = 100_000
) -> tuple[float, ...]:
    """Fit the weights for ``extract_main_text``, using blocks with unambiguous markup as weakly labelled examples.

    The weights generalise to pages without such markup. Training samples about ``max_pages`` pages and at most
    ``max_blocks`` of their blocks. Returns ``PRIOR_WEIGHTS`` if there are no labelled blocks.
    """
    in_sample = (
        pmod(xxhash64("page_id", "url"), lit(pages.count() // max_pages + 1)) == 0
    )
    sample = pages.filter(in_sample).selectExpr("CAST(html AS string)")
    blocks = map_chunks(
        sample, _extract_training_blocks, "x array<double>, label double", column="html"
    )
    blocks = (
        blocks.orderBy(xxhash64("x", monotonically_increasing_id()))
        .limit(max_blocks)
        .toArrow()
    )
    features = from_list_array(blocks["x"].combine_chunks())[0].reshape(
        -1, len(PRIOR_WEIGHTS)
    )
    return tuple(
        fit_logistic(
            features, blocks["label"].to_numpy(), np.array(PRIOR_WEIGHTS), precision=20
        ).tolist()
    )


def label_blocks(
    blocks: Sequence[Block], weights: Sequence[float] = PRIOR_WEIGHTS
) -> list[bool]:
    """Label each block of a page as content (True) or boilerplate (False)."""
    lower_bound, upper_bound = TEXT_LOG_ODDS_RANGE
    log_odds = [
        _markup_log_odds(block.element)
        + min(
            max(sum(map(mul, weights, _block_features(block))), lower_bound),
            upper_bound,
        )
        for block in blocks
    ]
    edges = [
        (u, v, round(cost * _UNITS_PER_NAT)) for u, v, cost in _smoothness_edges(blocks)
    ]
    return min_cut_source_side(
        [round(value * _UNITS_PER_NAT) for value in log_odds], edges
    )


def _block_features(block: Block) -> tuple[float, ...]:
    return (
        1.0,
        math.log(len(block.text)),
        block.link_share,
        float(block.text[-1] in ".!?。"),
    )


def _markup_log_odds(element: Element) -> float:
    if element.in_furniture:
        return IN_FURNITURE
    if element.in_header and not (
        element.in_article and element.in_content and element.tag in HEADING_TAGS
    ):
        return IN_HEADER
    log_odds = IN_ARTICLE if element.in_article else OUTSIDE_ARTICLE
    return log_odds + IN_CONTENT * element.in_content + HEADLINE * element.is_headline


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    last_child_by_parent: dict[Element | None, int] = {}
    for i, block in enumerate(blocks):
        if i:
            yield i - 1, i, 2 * ADJACENT / max(
                _tree_distance(blocks[i - 1].element, block.element), 2
            )
        if block.element.parent in last_child_by_parent:
            yield last_child_by_parent[block.element.parent], i, SIBLING
        last_child_by_parent[block.element.parent] = i


def _tree_distance(left: Element, right: Element) -> int:
    """Return the path length between two elements, capped at ``_MAX_TREE_DISTANCE``."""
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _extract_text_chunks(weights: Sequence[float], chunks: Chunks) -> Iterator[Columns]:
    for chunk in chunks:
        texts, n_blocks, n_kept = [], [], []
        for html in chunk["html"].to_pylist():
            blocks = parse_blocks(html or "")
            content_texts = [
                block.text
                for block, is_content in zip(blocks, label_blocks(blocks, weights))
                if is_content
            ]
            texts.append("\n\n".join(content_texts))
            n_blocks.append(len(blocks))
            n_kept.append(len(content_texts))
        yield {
            "page_id": chunk["page_id"],
            "url": chunk["url"],
            "text": texts,
            "n_blocks": n_blocks,
            "n_kept": n_kept,
        }


def _extract_training_blocks(chunks: Chunks) -> Iterator[Columns]:
    for chunk in chunks:
        blocks = [
            block
            for html in chunk["html"].to_pylist()
            for block in parse_blocks(html or "")
            if block.element.in_furniture
            or (block.element.in_article and block.element.in_content)
        ]
        yield {
            "x": list(map(_block_features, blocks)),
            "label": [float(not block.element.in_furniture) for block in blocks],
        }
