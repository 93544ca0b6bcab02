"""Incrementally updated tables that handle late, duplicate and corrected readings."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, percentile_approx, to_date

from wattloom.operators.lookup import Lookup
from wattloom.operators.readings import filter_valid_readings
from wattloom.schemas import LABEL_COL, METER_KEY, TIME_COL
from wattloom.sources.staging import stage_with_metrics
from wattloom.sources.versioned import MergeSpec, PartitionSpec, VersionedTable

_LATEST_REPORT_MERGE = MergeSpec(
    (*METER_KEY, TIME_COL, "day"),
    {
        "row_id": "max(row_id)",
        "first_row_id": "min(first_row_id)",
        LABEL_COL: f"max_by({LABEL_COL}, row_id)",
    },
)


def split_arrival_batches(
    rows: DataFrame, n_batches: int, after: int | None = None
) -> Iterator[tuple[DataFrame, int | None]]:
    """Split rows with a `row_id` above `after` into roughly equal batches, yielding each with its maximum `row_id`.

    If there are no such rows, yield one empty batch so that the target table is still created.
    """
    pending = rows if after is None else rows.where(col("row_id") > after)
    quantiles = percentile_approx(
        "row_id", [i / n_batches for i in range(1, n_batches + 1)], 100 * n_batches
    )
    min_id, max_id, boundaries = pending.agg(
        F.min("row_id"), F.max("row_id"), quantiles
    ).first()
    if min_id is None:
        yield pending, after
        return
    for end_id in sorted(
        {
            max_id,
            *(boundary for boundary in boundaries[:-1] if min_id <= boundary < max_id),
        }
    ):
        yield pending.where(col("row_id").between(min_id, end_id)), end_id
        min_id = end_id + 1


class CurrentReadings:
    """The latest reading per meter and timestamp. Upserts are idempotent and independent of batch order or boundaries."""

    def __init__(self, spark: SparkSession, path: str, period: str = "month"):
        self.table = VersionedTable(
            spark, path, PartitionSpec.by_period("day", period), _LATEST_REPORT_MERGE
        )

    def apply(self, readings: DataFrame, watermark: int | None = None) -> None:
        """Upsert raw readings without reading the table. A batch is never skipped because of its `watermark`."""
        updates = filter_valid_readings(readings).selectExpr(
            *METER_KEY,
            TIME_COL,
            "row_id",
            "row_id AS first_row_id",
            LABEL_COL,
            f"to_date({TIME_COL}) AS day",
        )
        self.table.append(_LATEST_REPORT_MERGE.merged(updates), watermark)

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def on_days_of(self, readings: DataFrame) -> DataFrame:
        """Return the current rows, including `day`, for the (home, day) pairs in the raw `readings`."""
        home_days = (
            filter_valid_readings(readings)
            .select("homeid", to_date(TIME_COL).alias("day"))
            .distinct()
        )
        affected_keys, metrics = stage_with_metrics(
            home_days, days=collect_set(col("day").cast("string"))
        )
        days = ", ".join(f"DATE '{day}'" for day in metrics["days"]) or "NULL"
        return Lookup.of(affected_keys, "homeid", "day").attach(
            self.table.read().where(f"day IN ({days})"), "left_semi"
        )
