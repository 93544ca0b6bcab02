"""Compare each document with a revision of itself and with the next document, using only Spark SQL functions.

The next document is an unrelated text from the same corpus, so its similarity is the baseline a revision must exceed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lead,
    left,
    length,
    lit,
    percentile_approx,
    pmod,
    regexp_count,
    sha2,
    substring_index,
    transform,
    when,
)

from wattloom.llm.fingerprints import (
    Syncmers,
    count_aligned_anchors,
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
)
from wattloom.llm.tables import get_shuffle_partitions, as_text_column

_MAX_ID = 2**63 - 1


def with_next_document(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each document's `doc_id`, full `text`, `anchors` and `fingerprint`, plus `next_text` and `next_anchors`.

    Documents are ordered by integer id, wrapping around from last to first, so a single document is paired with
    itself. Null ids sort last, rows with the same id are ordered by text, and null text is treated as empty.
    """
    docs = docs.select(
        col(id_col).alias("doc_id"),
        coalesce(as_text_column(text_col), lit("")).alias("text"),
        coalesce(col(id_col).cast("long"), lit(_MAX_ID)).alias("place"),
    )
    window = Window.partitionBy("range").orderBy("is_guest", "place", "text")
    lead_cols = (
        lead(name).over(window).alias(f"next_{name}") for name in ("text", "anchors")
    )
    paired_docs = fingerprint_documents(_range_partition_with_overlap(docs)).select(
        "*", *lead_cols
    )
    return paired_docs.where("NOT is_guest").drop("place", "is_guest", "range")


def compare_revisions(
    paired_docs: DataFrame, prefix_length: Column, suffix: Column
) -> DataFrame:
    """Compare each `with_next_document` row with a revision: its first `prefix_length` code points plus `suffix`.

    Returns the original and revised fingerprints, the Jaccard similarity to the revision and to the next document,
    and `n_in_place`: the number of anchors that keep their original position in the revision.
    """
    df = paired_docs.withColumns(
        {"kept": left("text", prefix_length), "ending": coalesce(suffix, lit(""))}
    )
    original_anchors = col("anchors")
    revised_anchors = col("revised")
    return _with_revised_anchors(df, Syncmers()).select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2(concat("kept", "ending"), 256).alias("edited_sha256"),
        "fingerprint",
        fingerprint(revised_anchors).alias("edited_fingerprint"),
        jaccard_similarity(original_anchors, revised_anchors).alias("near_edited"),
        jaccard_similarity(original_anchors, col("next_anchors")).alias("near_next"),
        count_aligned_anchors(original_anchors, revised_anchors).alias("n_in_place"),
    )


def _with_revised_anchors(df: DataFrame, syncmers: Syncmers) -> DataFrame:
    """Add the revision's anchors as `revised`, computed incrementally.

    An anchor depends only on its own tokens, so only those from the prefix's last `k` tokens onward need recomputing.
    """

    def count_tokens(text: Column) -> Column:
        return regexp_count(text, lit(syncmers.token))

    last_words = substring_index("kept", " ", -2 * syncmers.k)
    n_before = col("n_before")
    df = df.withColumn(
        "overlap",
        when(count_tokens(last_words) >= syncmers.k, last_words).otherwise(col("kept")),
    )
    df = df.withColumn(
        "n_before", count_tokens(left("kept", length("kept") - length("overlap")))
    )
    recomputed = syncmers.anchors(concat("overlap", "ending"))
    recomputed = F.filter(
        recomputed, lambda anchor: (anchor["position"] >= 0) | (n_before == 0)
    )
    recomputed = transform(
        recomputed,
        lambda anchor: anchor.withField("position", anchor["position"] + n_before),
    )
    unchanged = F.filter(
        "anchors", lambda anchor: (anchor["position"] < n_before) & (n_before > 0)
    )
    return df.withColumn("revised", concat(unchanged, recomputed))


def _range_partition_with_overlap(docs: DataFrame) -> DataFrame:
    """Range-partition rows by id, copying each range's first rows into the previous range with `is_guest` set."""
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    quantiles = percentile_approx(
        "place", [i / n_partitions for i in range(n_partitions)], 10 * n_partitions
    )
    boundaries = sorted(set(docs.agg(quantiles).first()[0] or [0]))
    # Quantiles are computed as doubles and can lose precision, so look up the actual first id of each range.
    ranges = (
        docs.withColumn("range", _find_range_index(boundaries))
        .groupBy("range")
        .min("place")
    )
    first_ids = sorted(first_id for _, first_id in ranges.collect()) or [0]
    overlap_flags = when(col("place").isin(first_ids), lit([False, True])).otherwise(
        lit([False])
    )
    exploded = docs.withColumn("is_guest", explode(overlap_flags))
    exploded = exploded.withColumn(
        "range",
        pmod(
            _find_range_index(first_ids) - col("is_guest").cast("int"), len(first_ids)
        ),
    )
    return exploded.repartitionById(len(first_ids), col("range"))


def _find_range_index(starts: list[int]) -> Column:
    """Binary-search `starts` for the index of the last value at or below the row's `place`, or 0 if there is none."""
    starts_array = expr(f"array({', '.join(f'{start}L' for start in starts)})")
    steps = lit([2**power for power in reversed(range(len(starts).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(starts_array, low + step) <= col("place"), low + step
        ).otherwise(low),
    )
