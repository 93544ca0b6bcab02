"""Spark session configs that force small inputs through the code paths meant for very large ones."""

from __future__ import annotations

from contextlib import contextmanager

from wattloom.session import MAX_DIRECT_WIDTH, MAX_GROUP_ROWS, SMALL_TABLE_BYTES

TINY_LIMITS_CONF = {
    SMALL_TABLE_BYTES.key: "0",
    MAX_GROUP_ROWS.key: "3",
    MAX_DIRECT_WIDTH.key: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# In `crowded`, the hourly weather and full rooms tables exceed this limit; the packed weather and metered rooms do not.
MEDIUM_LIMITS_CONF = {
    SMALL_TABLE_BYTES.key: "30000",
    "spark.sql.shuffle.partitions": "2",
}


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
