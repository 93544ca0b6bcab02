"""Extract the main text of web pages by labelling blocks as content or boilerplate with a minimum cut.

A classifier scores each block with the log-odds of being content, which is the cost of labelling it as boilerplate.
Adjacent blocks and DOM siblings incur a penalty if their labels differ, and closer blocks incur a larger one. As a
result, a short line inside an article is kept, while a long line inside a menu is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, struct

from wattloom.llm.batches import make_kernel_udf
from wattloom.llm.block_features import BlockFeatures, extract_block_features
from wattloom.llm.html_blocks import parse_page
from wattloom.llm.min_cut import min_cut_source_side
from wattloom.llm.tables import as_text_column, with_struct_fields
from wattloom.llm.training import bounded_sample, fit_logistic

# Default classifier weights, also used as the prior when fitting.
PRIOR_WEIGHTS = BlockFeatures(
    constant=-6.0,
    length=0.6,
    link_share=-3.0,
    is_all_links=-2.0,
    ends_sentence=0.8,
    is_paragraph=1.0,
    is_heading=1.5,
    is_legal_line=-9.0,
    density=0.5,
    in_core=4.0,
    in_sure_core=3.0,
    is_headline=7.0,
    beside_article=-1.5,
    is_appended=-11.0,
    in_entry=-10.0,
    in_frame=-13.0,
    named_boilerplate=-13.0,
    partly_named=-11.5,
)

# Penalties, in log-odds, for giving adjacent or sibling blocks different labels.
_ADJACENT, _SIBLINGS = 3.0, 0.5
_CAPACITY_SCALE = 1000


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS, html_col: str = "html"
) -> DataFrame:
    """Add a `text` column containing the content blocks in document order, one per line.

    Character references are decoded and whitespace is collapsed. Pages are processed independently and without
    truncation. The text is empty if the HTML is null or has no content blocks. A block is excluded if both labels have
    the same cost.
    """
    extract_udf = make_kernel_udf(partial(_extract_text_batch, list(weights)), "string")
    return with_struct_fields(
        pages,
        struct(extract_udf(make_valid_utf8(as_text_column(html_col))).alias("text")),
    )


def fit_block_classifier(
    pages: DataFrame,
    html_col: str = "html",
    max_fit_pages: int = 1000,
    max_fit_bytes: int = 16 * 2**20,
) -> BlockFeatures:
    """Fit the classifier weights on blocks unambiguously labelled by markup such as `<article>` or `<nav>`.

    The training data is augmented with a copy of each such page stripped of semantic tags and class and id hints, so
    the model learns to identify content from text and position alone. The training sample is limited to `max_fit_pages`
    distinct pages and `max_fit_bytes`. Returns the prior weights if there are no labelled blocks.
    """
    sample_df = bounded_sample(
        pages.select(as_text_column(html_col).alias("text")),
        max_fit_pages,
        max_fit_bytes,
    )
    examples = make_kernel_udf(_extract_examples_batch, "array<float>")(
        make_valid_utf8("text")
    )
    train_data = (
        sample_df.select(examples)
        .toArrow()[0]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS))
    )
    return BlockFeatures(
        *fit_logistic(train_data[:, 1:], train_data[:, 0], PRIOR_WEIGHTS, strength=10)
        .round(4)
        .tolist()
    )


def _extract_text_batch(weights: list[float], pages: pa.Array) -> pa.Array:
    return pa.array(
        [_extract_page_text(weights, html) for html in pages.to_pylist()], pa.string()
    )


def _extract_page_text(weights: Sequence[float], html: str | None) -> str:
    elements, blocks = parse_page(html)
    log_odds = (
        np.reshape(extract_block_features(elements, blocks), (-1, len(weights)))
        @ weights
    )
    edges = [
        (i, i + 1, _cost_to_capacity(_ADJACENT / max(block.hops, 1)))
        for i, block in enumerate(blocks[1:])
    ]
    edges += [
        (block.sibling, i, _cost_to_capacity(_SIBLINGS))
        for i, block in enumerate(blocks)
        if block.sibling >= 0
    ]
    return "\n".join(
        block.text
        for block in compress(
            blocks,
            min_cut_source_side(list(map(_cost_to_capacity, log_odds.tolist())), edges),
        )
    )


def _cost_to_capacity(cost: float) -> int:
    return round(cost * _CAPACITY_SCALE)


def _extract_examples_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [
            np.ravel(list(_iter_training_examples(html))).tolist()
            for html in pages.to_pylist()
        ],
        pa.list_(pa.float32()),
    )


def _iter_training_examples(html: str | None) -> Iterator[tuple]:
    """Yield each labelled block's features with and without semantic markup. The label replaces the intercept term."""
    elements, blocks = parse_page(html)
    markup_features = extract_block_features(elements, blocks)
    has_main_element = any(element.is_main for element in elements)
    for element in elements:
        element.forget_names()
    for original, stripped in zip(
        markup_features, extract_block_features(elements, blocks)
    ):
        is_ambiguous = (
            original.is_all_links
            or original.is_appended
            or original.in_entry
            or original.is_legal_line
        )
        is_boilerplate = original.in_frame or original.named_boilerplate
        if has_main_element and (
            is_boilerplate
            or (original.in_core and not is_ambiguous and not original.partly_named)
        ):
            yield from (
                (not is_boilerplate, *features[1:]) for features in (original, stripped)
            )
