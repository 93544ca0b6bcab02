"""Near-duplicate detection: min-max hash LSH generates candidates, and exact Jaccard similarity verifies them.

1. Documents with identical shingle sets are deduplicated into one node, regardless of the number of copies.
2. Nodes that match in a band share a bucket, whose lowest node is its *pivot*. All buckets of a pivot form a *tile*,
   which is compared within one task. Oversized tiles are split, with the pivot replicated to each part.
3. This resolves every bucket that was contained in one tile or now lies within one component. In the few remaining
   buckets, the *minority nodes* (those outside the largest component, `is_stray`) are rebucketed by their rarest
   shingles using the prefix and positional filters of Xiao et al. (2008). The filters have no false negatives, but
   separate pages built from the same template, which match in many bands without being near duplicates.
4. In the new buckets, minority nodes are compared with all other members, block by block.

Each task returns a spanning forest of its tile, and no step materializes all pairs in a bucket.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    isnull,
    max_by,
    row_number,
    struct,
)

from wattloom.llm.batches import make_kernel_udf
from wattloom.llm.components import connected_components
from wattloom.llm.min_max_hash import SimilarityConfig
from wattloom.llm.scratch import ScratchDir, materialize_result
from wattloom.llm.tables import row_key, salted_join, as_text_column, unique_column_name

BLOCK_SHINGLES = 2**17
# Small pivot tiles balance tasks at no extra cost. Blocks are large because each is replicated once per other block.
_PIVOT_TILE_NODES = 256
_BLOCK_NODES = 256
_SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>"
_SKETCH_CHUNK_BYTES = 2**19
_MEMBER_COLUMNS = ("node", "load", "label", "n")


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per document with its id, `n_shingles`, `component_id` (the component's lowest id) and `kept`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle forms a single shingle,
    null or blank texts match nothing, and long texts are not truncated. `kept` is true when the id equals
    `component_id`, so duplicate rows get identical results. Null ids sort last.

    Each task compares two blocks of about `block_shingles` shingles at a time.
    """
    assignments = _assign_duplicate_groups(
        docs, row_key(docs, id_col, text_col), config, id_col, text_col, block_shingles
    )
    component_id = col("keeper.id")
    is_representative = component_id.eqNullSafe(col("id"))
    return assignments.select(
        col("id").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per group from `find_near_duplicate_groups`: the one with the lowest id.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    key = row_key(docs, id_col, text_col)
    key_col = unique_column_name(docs, "key")
    assignments = _assign_duplicate_groups(
        docs, key, config, id_col, text_col, BLOCK_SHINGLES
    )
    representative_keys = (
        assignments.where("key = keeper.key")
        .select(col("key").alias(key_col))
        .distinct()
    )
    return (
        _deduplicate_by_key(docs.withColumn(key_col, key), key_col)
        .join(representative_keys, key_col, "semi")
        .drop(key_col)
    )


def _deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one arbitrary row per key. Spark applies the window limit within each input partition before the shuffle."""
    row_number_col = unique_column_name(df, "copy")
    numbered = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return numbered.where(col(row_number_col) == 1).drop(row_number_col)


def _assign_duplicate_groups(
    docs: DataFrame,
    key: Column,
    config: SimilarityConfig,
    id_col: str,
    text_col: str,
    block_shingles: int,
) -> DataFrame:
    """Return each row's `key`, `id` and `n_shingles`, plus the id and key of its group's representative (`keeper`)."""
    texts = docs.select(
        key.alias("key"),
        col(id_col).alias("id"),
        as_text_column(text_col).alias("text"),
    )
    sketch_udf = make_kernel_udf(config.sketch, _SKETCH_SCHEMA, _SKETCH_CHUNK_BYTES)
    with ScratchDir(docs.sparkSession) as scratch:
        sketches = texts.select("key", "id", sketch_udf("text").alias("sketch")).select(
            "key", "id", "sketch.*"
        )
        # Empty shingle sets are identical but must not match each other, so derive their digest from the row key.
        sketches = scratch.store(
            sketches.withColumn(
                "digest", expr("IF(n_shingles > 0, digest, unhex(hex(key)))")
            )
        )
        distinct_sets = sketches.groupBy("digest").agg(
            F.min("key").alias("node"),
            F.min(struct(isnull("id").alias("unnamed"), "id", "key")).alias("keeper"),
            count("*").alias("n_rows"),
            expr(
                f"least(greatest(first(n_shingles) / {block_shingles}, 1 / {_BLOCK_NODES}), 1)"
            ).alias("load"),
            first("buckets").alias("buckets"),
        )
        distinct_sets = scratch.store(distinct_sets)
        labelled = _with_component_labels(
            distinct_sets.select("digest", "node", "keeper"),
            _cluster_shingle_sets(distinct_sets, texts, config, scratch),
        )
        groups = labelled.groupBy("label").agg(F.min("keeper").alias("keeper"))
        representatives = salted_join(
            labelled.select("digest", "label"), groups, "label", "digest"
        )
        sketches = salted_join(
            sketches.drop("buckets"),
            representatives,
            "digest",
            "key",
            sizes=distinct_sets,
        )
        return materialize_result(sketches.select("key", "id", "n_shingles", "keeper"))


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return (
        nodes.join(components, "node", "left")
        .withColumn("label", coalesce("root", "node"))
        .drop("root")
    )


def _cluster_shingle_sets(
    distinct_sets: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the connected components of verified matches. A node's `load` is the fraction of a block it occupies."""
    bucket_entries = distinct_sets.select(
        "node", "load", explode("buckets").alias("bucket")
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        count("*").alias("n_rows"), F.min("node").alias("pivot")
    )
    buckets = scratch.store(buckets.where("n_rows > 1"))
    members = scratch.store(
        salted_join(
            bucket_entries, buckets.drop("n_rows"), "bucket", "node", sizes=buckets
        )
    )

    candidates = _deduplicate_by_key(texts.selectExpr("key AS node", "text"), "node")
    candidates = candidates.join(members.select("node").distinct(), "node", "semi")
    shingles_udf = make_kernel_udf(config.shingles, "array<long>")
    shingles = scratch.store(
        candidates.select("node", shingles_udf("text").alias("shingles"))
    )

    def verify_candidates(tiles: DataFrame) -> DataFrame:
        tile_shingles = salted_join(
            scratch.store(tiles), shingles, "node", "tile"
        ).select("tile", "label", "shingles")
        return tile_shingles.groupBy("tile").applyInArrow(
            lambda tile: config.link(tile), "node long, root long"
        )

    pivot_members = members.select("pivot", "node", "load").distinct()
    n_parts = expr(
        f"ceil(greatest(sum(load) / 2, count(*) / {_PIVOT_TILE_NODES})) AS n_parts"
    )
    pivots = scratch.store(
        pivot_members.groupBy("pivot").agg(count("*").alias("n_rows"), n_parts)
    )
    components = connected_components(
        verify_candidates(_build_pivot_tiles(pivot_members, pivots)), scratch
    )

    split_pivots = pivots.where("n_parts > 1")
    if split_pivots.isEmpty():
        return components
    unresolved = salted_join(
        members, split_pivots.select("pivot"), "pivot", "node", sizes=split_pivots
    )
    set_sizes = _with_component_labels(
        shingles.selectExpr("node", "bigint(size(shingles)) AS n"), components
    )
    unresolved = scratch.store(
        unresolved.select("bucket", "node", "load").join(set_sizes, "node")
    )
    bucket_stats = scratch.store(_summarize_buckets(unresolved))
    nodes = salted_join(
        unresolved, bucket_stats, "bucket", "node", sizes=bucket_stats
    ).groupBy(*_MEMBER_COLUMNS)
    nodes = scratch.store(
        nodes.agg(
            expr("bool_or(label <> largest) AS is_stray"), expr("min(smallest) AS m")
        )
    )
    if (
        rebucketed := _prefix_filter_buckets(nodes, shingles, config.least, scratch)
    ) is None:
        return components
    new_edges = scratch.store(
        verify_candidates(_build_block_tiles(rebucketed, scratch))
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges), scratch)
    )


def _summarize_buckets(members: DataFrame) -> DataFrame:
    """Summarize multi-component buckets: `largest` component, block counts for it and the rest, minimum set size."""
    agg_exprs = "sum(load) AS load", "count(*) AS n_rows", "min(n) AS n"
    component_stats = members.groupBy("bucket", "label").agg(*map(expr, agg_exprs))
    bucket_stats = component_stats.groupBy("bucket").agg(
        count("*").alias("n_components"),
        F.sum("n_rows").alias("n_rows"),
        max_by("label", "load").alias("largest"),
        F.min("n").alias("smallest"),
        ceil(F.max("load")).alias("n_main"),
        ceil(F.sum("load") - F.max("load")).alias("n_stray"),
    )
    return bucket_stats.where("n_components > 1")


def _prefix_filter_buckets(
    nodes: DataFrame, shingles: DataFrame, threshold: Fraction, scratch: ScratchDir
) -> DataFrame | None:
    """Rebucket nodes by shingle so that each minority node shares a bucket with all its matches in other components.

    With shingles ordered by ascending frequency, the overlap of a set of size n with a set of size m is at most the
    length of its suffix from their first common shingle (`remains`). A match at threshold t requires an overlap of
    t(n + m)/(1 + t). A minority node therefore enters a shingle's bucket with an upper bound, `reach`: the size of the
    largest set it could match with that shingle as their first in common.

    Returns the bucket members, or None if no minority node passes the filters.
    """
    p, q = threshold.as_integer_ratio()
    bucket_aggs = expr("count(*) AS n_rows"), expr(
        "min(label) < max(label) AS is_mixed"
    )

    def explode_shingles(df: DataFrame) -> DataFrame:
        return df.join(shingles, "node").select(
            *_MEMBER_COLUMNS, explode("shingles").alias("bucket")
        )

    shingle_counts = (
        explode_shingles(nodes)
        .groupBy("bucket")
        .agg(*bucket_aggs, F.min("n").alias("smallest"), F.min("node").alias("node"))
    )
    shingle_counts = scratch.store(shingle_counts.where("is_mixed OR n_rows = 1"))
    # Most minority nodes have too many unique shingles to match anything, so prune them before sorting.
    unique_counts = (
        shingle_counts.where("n_rows = 1")
        .groupBy("node")
        .agg(count("*").alias("n_own"))
    )
    candidates = nodes.join(unique_counts, "node", "left").where(
        f"is_stray AND (n - coalesce(n_own, 0)) * {p + q} >= {p} * (n + m)"
    )
    # Shingles confined to one component add no new matches and are ordered first, so only the others need ranking.
    shared_shingles = shingle_counts.where("is_mixed").select(
        "bucket", "n_rows", "smallest"
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("n_rows"), "bucket"))
        .cast("long")
    )
    minority_entries = salted_join(
        explode_shingles(candidates),
        shared_shingles,
        "bucket",
        "node",
        sizes=shared_shingles,
    )
    minority_entries = minority_entries.withColumn("remains", suffix_length).withColumn(
        "reach", expr(f"remains * {p + q} DIV {p} - n")
    )
    minority_entries = scratch.store(
        minority_entries.where(f"{q} * remains >= {p} * n AND smallest <= reach")
    )
    if minority_entries.isEmpty():
        return None

    size_bounds = scratch.store(
        minority_entries.groupBy("bucket", "n_rows").agg(F.max("reach").alias("reach"))
    )
    majority_entries = salted_join(
        explode_shingles(nodes.where("NOT is_stray")),
        size_bounds,
        "bucket",
        "node",
        sizes=size_bounds,
    )
    members = scratch.store(
        majority_entries.where("n <= reach")
        .union(minority_entries.select(majority_entries.columns))
        .select("bucket", *_MEMBER_COLUMNS)
    )
    # Shingles from the same passage yield buckets with identical members, so deduplicate by membership fingerprint.
    fingerprints = (
        members.groupBy("bucket")
        .agg(*bucket_aggs, expr("bit_xor(xxhash64(node)) AS lineup"))
        .where("is_mixed")
    )
    distinct_buckets = scratch.store(
        fingerprints.groupBy("lineup", "n_rows").agg(F.min("bucket").alias("bucket"))
    )
    return scratch.store(
        salted_join(
            members,
            distinct_buckets.select("bucket"),
            "bucket",
            "node",
            sizes=distinct_buckets,
        )
    )


def _build_pivot_tiles(pivot_members: DataFrame, pivots: DataFrame) -> DataFrame:
    parts_expr = "IF(node = pivot, sequence(0, n_parts - 1), array(pmod(xxhash64(node, pivot), n_parts)))"
    assignments = salted_join(
        pivot_members, pivots, "pivot", "node", sizes=pivots
    ).selectExpr("*", f"explode({parts_expr}) AS part")
    return assignments.selectExpr(
        "xxhash64(pivot, part) AS tile", "node", "node AS label"
    )


def _build_block_tiles(members: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Build tiles that cover every pair of members in a bucket, except pairs within its largest component.

    Minority nodes are hashed into the first blocks. Every block is paired with each minority block, and blocks of the
    largest component are never paired with each other.
    """
    bucket_stats = scratch.store(_summarize_buckets(members))
    block_expr = "IF(label = largest, n_stray + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_stray))"
    paired_blocks_expr = "sequence(0, n_stray - 1 + IF(label = largest, 0, n_main))"
    assignments = salted_join(
        members, bucket_stats, "bucket", "node", sizes=bucket_stats
    )
    assignments = assignments.selectExpr(
        "*", f"{block_expr} AS block", f"explode({paired_blocks_expr}) AS other"
    )
    return assignments.selectExpr(
        "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
        "node",
        "label",
    )
