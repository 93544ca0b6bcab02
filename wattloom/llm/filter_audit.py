"""Audit document filter interactions: what each filter removes under every ordering, and what it alone catches.

Texts are scanned once. The audit depends only on which filters each document fails, so documents are aggregated by
`part` and set of failed filters, and the results for every ordering are derived from that small table of counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    sha2,
    split,
    struct,
    unhex,
    when,
)

from wattloom.llm.scratch import materialize_result
from wattloom.llm.tables import salted_join, as_text_column
from wattloom.llm.text_measures import MEASURES, SYMBOLS, measures

# Failure condition for each filter, as a SQL predicate over the text metrics and `is_copy`.
FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct_words < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}

_FAILS = "cell.failed & own <> 0"
_GONE = "cell.failed & earlier <> 0"
# Maps each audit column to a (predicate, value to sum) pair of SQL expressions.
_AUDIT_COUNT_EXPRS = {
    "kept": (f"NOT ({_FAILS} OR {_GONE})", "cell.n"),
    "removed": (f"{_FAILS} AND NOT {_GONE}", "cell.n"),
    "redundant": (f"{_FAILS} AND {_GONE}", "cell.n"),
    "unique_fails": ("cell.failed = own", "cell.n"),
    "good_lost": (f"{_FAILS} AND NOT {_GONE}", "cell.n_good"),
    "toxic_lost": (f"{_FAILS} AND NOT {_GONE}", "cell.n_toxic"),
    # Among the filters a document fails, each comes first in an equal fraction of all orderings.
    "shapley": (_FAILS, "cell.n * (n_orders DIV bit_count(cell.failed))"),
}


def evaluate_filters(
    docs: DataFrame,
    filters: Mapping[str, str] = FILTERS,
    symbols: str = SYMBOLS,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """Return each document's `id`, `part`, text metrics, `is_copy` and `failed` (the letters of its failed filters).

    A null text or part is treated as an empty string, and long texts are not truncated. `is_copy` is true if a row
    with a smaller ID, in any part, has the same text by SHA-256. Rows that share an ID are therefore not duplicates of
    each other, and a null ID compares as neither smaller nor larger than any other.
    """
    if not filters or any(
        len(letter) != 1 or not letter.isalpha() for letter in filters
    ):
        raise ValueError("name each filter by one letter")
    text, part = (
        coalesce(as_text_column(name), lit("")) for name in (text_col, part_col)
    )
    digest = unhex(sha2(text, 256)).alias("digest")
    metrics = measures(text, symbols).alias("measures")
    metrics_df = docs.select(
        col(id_col).alias("id"), part.alias("part"), digest, metrics
    )
    metrics_df = materialize_result(
        metrics_df.select("id", "part", "digest", "measures.*")
    )
    duplicates_df = metrics_df.groupBy("digest").agg(
        F.min("id").alias("first_id"), count("*").alias("n_rows")
    )
    duplicates_df = materialize_result(duplicates_df.where("n_rows > 1"))
    metrics_df = salted_join(
        metrics_df, duplicates_df, "digest", "id", "left", sizes=duplicates_df
    )
    metrics_df = metrics_df.selectExpr(
        "id", "part", *MEASURES, "coalesce(id > first_id, false) AS is_copy"
    )
    failed_letters = (
        when(expr(condition), letter) for letter, condition in filters.items()
    )
    return metrics_df.withColumn("failed", concat_ws("", *failed_letters))


def audit_filters(
    failures: DataFrame,
    labels: DataFrame,
    letters: str = "ABCDE",
    id_col: str = "doc_id",
) -> DataFrame:
    """Aggregate the output of `evaluate_filters` into one row per `part`, `filter_order` and `step`.

    `filter_order` covers every permutation of `letters`, and `step` is one-based. Each row counts the documents `kept`
    after the step, `removed` by it, `redundant` (failing its filter but already removed) and `unique_fails` (failing
    only its filter). `good_lost` and `toxic_lost` count the removed documents labelled as good quality or toxic.
    `shapley` is the filter's `removed` count summed over all orderings. All-zero rows are included.

    `labels` must have `id_col`, `quality` and `toxic` columns. A label applies if it is 1 in any of a document's rows.
    """
    label_aggs = (
        bool_or(col(name).cast("int") == 1).alias(name) for name in ("quality", "toxic")
    )
    labelled_df = failures.join(
        labels.groupBy(col(id_col).alias("id")).agg(*label_aggs), "id", "left"
    )
    filter_bits = {letter: 1 << i for i, letter in enumerate(letters)}
    failed_mask = sum(
        col("failed").contains(letter).cast("int") * bit
        for letter, bit in filter_bits.items()
    )
    counts_df = labelled_df.groupBy("part", failed_mask.alias("failed")).agg(
        count("*").alias("n"),
        count_if("quality").alias("n_good"),
        count_if("toxic").alias("n_toxic"),
    )
    parts_df = counts_df.groupBy("part").agg(
        collect_list(struct("failed", "n", "n_good", "n_toxic")).alias("cells")
    )

    orderings = split(lit(" ".join(map("".join, permutations(letters)))), " ")
    ordered_bits_sql = f"transform(split(filter_order, ''), letter -> shiftleft(1, instr('{letters}', letter) - 1))"
    steps_df = (
        parts_df.withColumn("filter_order", explode(orderings))
        .selectExpr(
            "*",
            f"{ordered_bits_sql} AS bits",
            f"{math.factorial(len(letters))} AS n_orders",
        )
        .selectExpr("*", "posexplode(bits) AS (n_earlier, own)")
        .selectExpr(
            "*",
            "aggregate(slice(bits, 1, n_earlier), 0, (mask, bit) -> mask | bit) AS earlier",
        )
    )
    count_exprs = (
        f"aggregate(cells, 0L, (total, cell) -> total + IF({condition}, {amount}, 0)) AS {name}"
        for name, (condition, amount) in _AUDIT_COUNT_EXPRS.items()
    )
    return steps_df.selectExpr(
        "part", "filter_order", "n_earlier + 1 AS step", *count_exprs
    )
