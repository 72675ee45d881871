"""Extract the main text of web pages, using a minimum cut to separate content from boilerplate.

Each block of a page is a graph node. A classifier's log-odds that the block is content determine the capacity of its
edge to the content or boilerplate terminal. Adjacent blocks are joined by edges whose capacity decays with DOM
distance, and siblings are joined as well. The cut thus keeps a short line in an article but drops a sentence in a menu.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm import tasks
from shopstrata.llm.frames import sanitize_text
from shopstrata.llm.html_blocks import HEADING_TAGS, Block, parse_page
from shopstrata.llm.html_regions import Region, is_furniture, assign_regions
from shopstrata.llm.minimum_cut import find_source_side
from shopstrata.llm.training import fit_logistic, hash_sample

# All values are log-odds. Text features are capped so that they contribute less than explicit article markup.
REGION_LOG_ODDS = {
    Region.FURNITURE: -20.0,
    Region.BESIDE_ARTICLE: -6.0,
    Region.UNMARKED: 0.0,
    Region.ARTICLE: 6.0,
}
MAX_FEATURE_LOG_ODDS = 4.0
NEIGHBOUR_TIE, SIBLING_TIE = 2.5, 1.0
# The cost of mislabelling a block is its log-odds times a weight of 1 + length / CHARACTERS_PER_WEIGHT_UNIT.
CHARACTERS_PER_WEIGHT_UNIT = 100
_CAPACITY_UNITS = 1000
_BLOCKS_PER_EXAMPLE = 32


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression with weights for the intercept, log length, link density, end punctuation and heading flag.

    The default weights initialize training and are the fallback when the pages provide no training examples.
    """

    weights: tuple[float, ...] = (-4.5, 1.2, -7.0, 1.5, 2.0)

    def log_odds(self, block: Block, region: Region) -> float:
        score = max(
            -MAX_FEATURE_LOG_ODDS,
            min(
                sum(map(mul, self.weights, _extract_features(block))),
                MAX_FEATURE_LOG_ODDS,
            ),
        )
        # Being inside the article is weak evidence for a link-heavy block, such as a further reading list.
        is_discounted = (
            region is Region.ARTICLE and block.element.tag not in HEADING_TAGS
        )
        return score + REGION_LOG_ODDS[region] * (
            1 - is_discounted * block.link_share**2
        )


def fit_block_classifier(pages: DataFrame, max_pages: int = 1000) -> BlockClassifier:
    """Sample up to ``max_pages`` pages and fit the classifier on those with explicit article markup.

    Block labels are derived from the markup, and the classifier generalizes to pages without it. These labels are
    noisy, so the fit is regularized towards the default weights.
    """

    def extract_labelled_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        for batch in tasks.slice_batches(batches):
            examples = []
            for blocks, regions in map(
                _parse_blocks_and_regions, batch["text"].to_pylist()
            ):
                if Region.ARTICLE in regions:
                    examples += list(zip(blocks, regions))[
                        :: math.ceil(len(blocks) / _BLOCKS_PER_EXAMPLE)
                    ]
            labels = [region is Region.ARTICLE for _, region in examples]
            yield {
                "label": labels,
                "features": [_extract_features(block) for block, _ in examples],
            }

    sampled_ids = hash_sample(pages.select("page_id").distinct(), "page_id", max_pages)
    sample = pages.join(F.broadcast(sampled_ids), "page_id", "left_semi").groupBy(
        "page_id"
    )
    sample = sample.agg(F.max(sanitize_text("html")).alias("text"))
    examples = sorted(
        tasks.map_partitions(
            sample, extract_labelled_blocks, "label boolean, features array<double>"
        ).collect()
    )
    prior = np.array(BlockClassifier().weights)
    features = np.array([row.features for row in examples]).reshape(-1, len(prior))
    labels = np.array([row.label for row in examples], float)
    return BlockClassifier(
        tuple(
            fit_logistic(
                features, labels, prior, stiffness=1 + len(labels) / 4
            ).tolist()
        )
    )


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page and its length, ``n_chars``, without a shuffle.

    Character references are decoded, whitespace is collapsed, and blocks are joined by single spaces in page order.
    Null, empty and boilerplate-only pages yield an empty string. Rows are processed independently, so duplicates and
    null ids need no special handling. Existing ``text`` and ``n_chars`` columns are overwritten; others pass through.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, classifier) for html in html_batch.to_pylist()],
            pa.string(),
        )

    text = tasks.make_text_udf(pages.sparkSession, extract_batch, "string")(
        sanitize_text("html")
    )
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def extract_page_text(
    html: str, classifier: BlockClassifier = BlockClassifier()
) -> str:
    blocks, regions = _parse_blocks_and_regions(html)
    weights = (
        _CAPACITY_UNITS * (1 + len(block.text) / CHARACTERS_PER_WEIGHT_UNIT)
        for block in blocks
    )
    terminal_capacities = [
        round(weight * log_odds)
        for weight, log_odds in zip(weights, map(classifier.log_odds, blocks, regions))
    ]
    content_mask = find_source_side(
        terminal_capacities, _pairwise_costs(blocks, regions)
    )
    return " ".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _parse_blocks_and_regions(html: str) -> tuple[list[Block], list[Region]]:
    elements, blocks = parse_page(html, starts_block=is_furniture)
    return blocks, assign_regions(elements, blocks)


def _extract_features(block: Block) -> list[float]:
    ends_sentence = block.text.rstrip("\"')”’").endswith((".", "!", "?", "。"))
    return [
        1.0,
        math.log(len(block.text)),
        block.link_share,
        float(ends_sentence),
        float(block.element.tag in HEADING_TAGS),
    ]


def _pairwise_costs(
    blocks: Sequence[Block], regions: Sequence[Region]
) -> Iterator[tuple[int, int, int]]:
    """Yield the cost of labelling adjacent or sibling blocks differently. There is no cost across region boundaries."""
    last_child = {}
    for index, (block, region) in enumerate(zip(blocks, regions)):
        if index and regions[index - 1] is region:
            yield index - 1, index, round(
                _CAPACITY_UNITS * NEIGHBOUR_TIE * (2 / max(block.distance, 2)) ** 2
            )
        sibling_key = (block.element.parent, region)
        if last_child.get(sibling_key, index) < index - 1:
            yield last_child[sibling_key], index, round(_CAPACITY_UNITS * SIBLING_TIE)
        last_child[sibling_key] = index
