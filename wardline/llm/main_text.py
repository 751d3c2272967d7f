"""Main text extraction from web pages using minimum-cut block labelling.

A classifier scores each block with its log-odds of being content, which become source or sink edge capacities.
Consecutive and sibling blocks are connected by edges whose capacity decreases with their distance in the DOM tree.
The minimum cut therefore keeps a short line surrounded by paragraphs and drops a long one surrounded by menus.

The classifier is weakly supervised and needs no labelled pages. Labels are derived from markup hints, and each
training block is included with and without its markup features so that the model generalizes to pages without
semantic markup. Markup is treated as an ordinary feature: no tag or name determines a block's label on its own.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.numbers import uniform_hash
from wardline.llm.documents import stored
from wardline.llm.expressions import null_to_empty
from wardline.llm.min_cut import find_source_side
from wardline.llm.page_blocks import Block, extract_blocks
from wardline.scratch import discarding_intermediates

# Prior coefficients, in log-odds per unit of each feature.
PRIOR_INTERCEPT = -3.0
MARKUP_WEIGHTS = {
    "in_marked_content": 4.0,
    "beside_marked_content": -3.0,
    "in_furniture": -9.0,
    "in_thread": -9.0,
    "has_boilerplate_name": -8.0,
}
PRIOR_WEIGHTS = {
    "log_words": 0.4,
    "link_share": -3.5,
    "is_link_item": -5.0,
    "ends_sentence": 0.5,
    "is_paragraph": 0.5,
    "is_title": 2.0,
    "in_densest_part": 4.5,
    **MARKUP_WEIGHTS,
}
# Log-odds are quantized to integer multiples of this value so that flow arithmetic is exact.
CAPACITY_UNIT = 0.001
RIDGE_PENALTY = 0.01
MAX_ITERATIONS = 200
# Tasks launched per training iteration. A few are enough because the sample is small regardless of corpus size.
FITTING_TASKS = 4


@dataclass(frozen=True)
class BlockLabeller:
    """A logistic block classifier. ``smoothness`` scales the log-odds penalty for neighbours with different labels."""

    intercept: float = PRIOR_INTERCEPT
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    smoothness: float = 3.0

    def main_text(self, html: Column) -> Column:
        """Extract the content blocks from the full page and join them with single spaces, in document order.

        Character references are decoded and whitespace is collapsed. Null or empty pages, and pages with no content,
        return an empty string. Malformed HTML is parsed on a best-effort basis. Ties are labelled as boilerplate.
        """

        @F.arrow_udf("string")
        def main_text(pages: pa.Array) -> pa.Array:
            return pa.array(
                [
                    " ".join(self.content(extract_blocks(page.as_py())))
                    for page in pages
                ],
                pa.string(),
            )

        return main_text(null_to_empty(html))

    def content(self, blocks: list[Block]) -> list[str]:
        """Return the text of each block on the content side of the minimum cut."""
        gains, edges = [], []
        for block_idx, block in enumerate(blocks):
            score = sum(
                [
                    weight * getattr(block, name)
                    for name, weight in self.weights.items()
                ],
                self.intercept,
            )
            gains.append(round(score / CAPACITY_UNIT))
            for neighbour_idx, distance in (
                (block_idx - 1, block.distance),
                (block.sibling, 2),
            ):
                if neighbour_idx >= 0:
                    edges.append(
                        (
                            neighbour_idx,
                            block_idx,
                            round(self.smoothness / (1 + distance) / CAPACITY_UNIT),
                        )
                    )
        return [
            block.text
            for block, is_content in zip(
                blocks, find_source_side(gains, edges), strict=True
            )
            if is_content
        ]


@discarding_intermediates()
def fit_block_labeller(
    pages: DataFrame,
    sample_pages: int = 2000,
    blocks_per_page: int = 100,
    trust: float = 0.5,
) -> BlockLabeller:
    """Fit the classifier on up to ``sample_pages`` distinct pages and ``blocks_per_page`` weakly labelled blocks each.

    Trains a class-balanced logistic regression. Its coefficients are scaled by ``trust`` and added to the priors
    to avoid overfitting a corpus with a single layout. The priors are returned unchanged if the sample has no
    markup hints or contains only one class.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch["html"]):
            if hinted_blocks := list(
                filter(_has_markup_hint, extract_blocks(page.as_py()))
            ):
                sampled = hinted_blocks[
                    :: (len(hinted_blocks) - 1) // blocks_per_page + 1
                ]
                masked = [
                    block._replace(**dict.fromkeys(MARKUP_WEIGHTS, False))
                    for block in sampled
                ]
                features = [
                    [float(getattr(block, name)) for name in PRIOR_WEIGHTS]
                    for block in sampled + masked
                ]
                labels = [
                    float(block.in_marked_content and not block.is_link_item)
                    for block in sampled
                ]
                yield pa.record_batch({"label": 2 * labels, "values": features})

    html_df = pages.select(null_to_empty(F.col("html")).alias("html"))
    page_hash = uniform_hash(0, F.col("html"))
    sample_df = (
        html_df.filter(page_hash * html_df.count() < sample_pages)
        .distinct()
        .orderBy(page_hash)
        .limit(sample_pages)
    )
    blocks_df = sample_df.mapInArrow(
        build_examples, "label double, values array<double>"
    )
    examples_df = stored(
        blocks_df.groupBy("label", "values").count().repartition(FITTING_TASKS)
    )
    class_sizes = dict(examples_df.groupBy("label").sum("count").collect())
    if len(class_sizes) < 2:
        return BlockLabeller()

    weight = F.col("count") / F.when(F.col("label") == 1, class_sizes[1]).otherwise(
        class_sizes[0]
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=RIDGE_PENALTY,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(
        examples_df.withColumns(
            {"features": array_to_vector("values"), "weight": weight}
        )
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the block classifier did not converge in {MAX_ITERATIONS} iterations"
        )

    def adjust_prior(prior: float, fitted: float) -> float:
        return round(prior + trust * float(fitted), 2)

    weights = map(adjust_prior, PRIOR_WEIGHTS.values(), model.coefficients)
    return BlockLabeller(
        adjust_prior(PRIOR_INTERCEPT, model.intercept),
        dict(zip(PRIOR_WEIGHTS, weights, strict=True)),
    )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Return ``page_id``, ``url``, the extracted main ``text`` and ``n_chars`` for each row of ``pages``.

    Duplicate rows and rows with nulls are preserved, other columns are ignored, and empty input produces an empty
    DataFrame.
    """
    text_df = pages.select(
        "page_id", "url", labeller.main_text(F.col("html")).alias("text")
    )
    return text_df.withColumn("n_chars", F.length("text").cast("bigint"))


def _has_markup_hint(block: Block) -> bool:
    return any(
        (
            block.in_marked_content,
            block.in_furniture,
            block.in_thread,
            block.has_boilerplate_name,
        )
    )
