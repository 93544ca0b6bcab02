"""Variable indices of a linear model, in order: the constant, the label, numeric features, indicators."""

from __future__ import annotations

from wattloom.features.table import Layout

CONSTANT, TARGET, FIRST_FEATURE = 0, 1, 2
# A variance below this fraction of the mean square is rounding noise, so the variable is treated as constant.
NOISE_THRESHOLD = 1e-13


def first_indicator_index(layout: Layout) -> int:
    return FIRST_FEATURE + len(layout.numeric)


def variable_spans(layout: Layout) -> dict[str, range]:
    """Map each numeric feature and encoded column to its range of variable indices."""
    offset = first_indicator_index(layout)
    spans = {
        name: range(index, index + 1)
        for index, name in enumerate(layout.numeric, FIRST_FEATURE)
    }
    return spans | {
        name: range(span.start + offset, span.stop + offset)
        for name, span in layout.vocabulary.spans.items()
    }


def in_spans_sql(column: str, spans: list[range]) -> str:
    """Build a SQL predicate that tests whether the index in `column` falls within any of `spans`."""
    return (
        "("
        + (
            " OR ".join(
                f"{column} BETWEEN {span.start} AND {span.stop - 1}" for span in spans
            )
            or "false"
        )
        + ")"
    )
