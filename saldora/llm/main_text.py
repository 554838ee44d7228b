"""Extract the main text of web pages by minimum-cut labelling of their blocks.

A classifier scores each block with the log-odds of being content, which become its source or sink
capacity. Blocks that are consecutive or DOM siblings are connected by edges whose capacity
decreases with DOM distance. The minimum cut keeps a short line inside an article and drops a long
one inside a footer.

The classifier needs no manual labels. It is trained on pages whose markup identifies the content
and generalises to pages whose markup does not. Extraction is a single pass with no shuffle.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from saldora.llm.batches import map_batches, prepare_workers, iter_strings
from saldora.llm.frames import bounded_sample, column
from saldora.llm.html_blocks import (
    BOILERPLATE,
    CONTENT,
    ELSEWHERE,
    UNKNOWN,
    Block,
    Element,
    read_blocks,
)
from saldora.llm.min_cut import solve_min_cut

# Block features and their prior weights, used for both initialisation and regularisation.
PRIOR_WEIGHTS = {
    "constant": -4.0,
    "log of characters": 0.5,
    "share in links": -8.0,
    "ends a sentence": 0.5,
    "is a paragraph": 1.0,
    "is a heading": 1.0,
    "container's share of the page": 2.0,
    "lies directly in the body": -1.5,
}
PRIOR_STRENGTH = 0.02
FITTING_STEPS = 64

# Log-odds offset per zone, and the penalty for labelling two blocks differently, by DOM distance.
ZONE_LOG_ODDS = {BOILERPLATE: -30.0, ELSEWHERE: -6.0, UNKNOWN: 0.0, CONTENT: 5.0}
SMOOTHNESS = (3.0, 2.5, 2.5, 0.8, 0.6, 0.2)
CAPACITY_PER_LOG_ODDS = 100

Weights = Sequence[float]


def fit_block_classifier(
    pages_df: DataFrame,
    *,
    max_pages: int = 1000,
    max_blocks: int = 50_000,
    id_column: str = "page_id",
    html_column: str = "html",
) -> Weights:
    """Fit a logistic regression on blocks labelled by their markup.

    Uses at most ``max_blocks`` blocks from ``max_pages`` sampled page ids. Returns the prior
    weights if there are no labelled blocks.
    """
    html_df = pages_df.select(
        column(id_column).alias("id"), column(html_column).alias("html")
    )
    sampled_ids_df = broadcast(bounded_sample(html_df.select("id"), ["id"], max_pages))

    def extract_examples(batch: pa.RecordBatch):
        examples = [
            [float(block.element.zone == CONTENT), *features]
            for blocks in map(read_blocks, iter_strings(batch["html"]))
            for block, features in zip(blocks, _extract_features(blocks))
            if block.element.zone != UNKNOWN
        ]
        return [examples]

    sampled_df = html_df.join(sampled_ids_df, "id", "left_semi")
    examples_df = map_batches(
        sampled_df, extract_examples, "example array<double>", "html"
    )
    samples = (
        examples_df.orderBy(xxhash64("example")).limit(max_blocks).toArrow()["example"]
    )
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    if len(samples):
        labels, features = np.hsplit(np.array(samples.to_pylist()), [1])
        # The logistic loss has curvature at most 1/4, so this bound guarantees descent at each step.
        curvature = features.T @ features / len(samples) / 4 + PRIOR_STRENGTH * np.eye(
            len(prior)
        )
        for _ in range(FITTING_STEPS):
            errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels.ravel()
            gradient = features.T @ errors / len(samples) + PRIOR_STRENGTH * (
                weights - prior
            )
            weights = weights - np.linalg.solve(curvature, gradient)
    return weights.tolist()


def extract_main_text(
    pages_df: DataFrame, weights: Weights, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's content blocks, space-separated in page order.

    All rows are kept, including duplicates, and an existing ``text`` column is replaced. The text
    is empty for null pages and pages without content. Long or malformed pages are parsed in full.
    A block is dropped if keeping and dropping it cost the same. Empty input gives empty output.
    """
    prepare_workers(pages_df.sparkSession)

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html, weights) for html in iter_strings(htmls)), pa.string()
        )

    return pages_df.withColumn("text", extract(column(html_column)))


def main_text(html: str, weights: Weights) -> str:
    blocks = read_blocks(html)
    terminal_capacities = [
        round(
            CAPACITY_PER_LOG_ODDS
            * (math.sumprod(weights, features) + ZONE_LOG_ODDS[block.element.zone])
        )
        for block, features in zip(blocks, _extract_features(blocks))
    ]
    labels = solve_min_cut(terminal_capacities, _smoothness_edges(blocks))
    return " ".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def _extract_features(blocks: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    page_chars = sum(len(block.text) for block in blocks)
    for block in blocks:
        element = block.element
        container = element.parent or element
        yield (
            1.0,
            math.log(min(len(block.text), 2000)),
            block.link_chars / len(block.text),
            float(block.ends_sentence),
            float(element.tag in ("p", "pre", "blockquote")),
            float(element.tag in ("h1", "h2", "h3")),
            container.chars / page_chars,
            float(container.tag in ("", "html", "body")),
        )


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges linking each block to the previous block and the last one with the same parent.

    Blocks in different zones are already separated by markup, so their edge gets the lowest
    capacity.
    """
    last_index_by_parent = {}
    for index, block in enumerate(blocks):
        element = block.element
        for prev_index in {index - 1, last_index_by_parent.get(element.parent, -1)} - {
            -1
        }:
            neighbour = blocks[prev_index].element
            distance = (
                _tree_distance(element, neighbour)
                if element.zone == neighbour.zone
                else -1
            )
            yield prev_index, index, round(CAPACITY_PER_LOG_ODDS * SMOOTHNESS[distance])
        last_index_by_parent[element.parent] = index


def _tree_distance(left: Element, right: Element) -> int:
    """Return the DOM path length between two elements, capped at the last ``SMOOTHNESS`` index."""
    max_distance, heights = len(SMOOTHNESS) - 1, {}
    while left and len(heights) < max_distance:
        heights[left], left = len(heights), left.parent
    for height in range(max_distance):
        if right in heights:
            return min(height + heights[right], max_distance)
        right = right and right.parent
    return max_distance
