"""Approximate distinct counts in fixed memory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, hll_sketch_agg, when, xxhash64

# 2**14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14


def distinct_sketch(*columns: str) -> Column:
    """Aggregate the value combinations of `columns` into a mergeable HyperLogLog sketch, skipping any with a null."""
    all_non_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    return hll_sketch_agg(when(all_non_null, xxhash64(*columns)), HLL_PRECISION)
