"""Sessionize high-usage readings into episodes in any arrival order. Session windows would drop late readings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.functions.times import epoch_seconds, from_epoch_seconds
from wattloom.operators.readings import filter_valid_readings
from wattloom.schemas import LABEL_COL, TIME_COL
from wattloom.sources.inputs import stream_input
from wattloom.sources.outputs import OutputStore
from wattloom.sources.versioned import MergeSpec, PartitionSpec, VersionedTable
from wattloom.streaming import episode_state
from wattloom.streaming.running import write_stream_to_table

_EPISODE_BOUND_COLUMNS = ("episode_start", "episode_end")


def stream_episode_changes(
    readings: DataFrame, min_wh: float, gap_seconds: int
) -> DataFrame:
    """Return a change stream of new and updated episodes. Deletions are tombstones with `n_readings` set to 0.

    Each task pre-aggregates its readings to limit skew, so a high-volume home shuffles only a few intervals.
    """
    high_use = filter_valid_readings(
        readings.where(col(LABEL_COL) >= min_wh)
    ).withColumns(dict.fromkeys(_EPISODE_BOUND_COLUMNS, epoch_seconds(TIME_COL)))
    intervals = high_use.selectExpr(
        "homeid", *_EPISODE_BOUND_COLUMNS, "1L AS n_readings", f"{LABEL_COL} AS peak_wh"
    )
    intervals = intervals.mapInPandas(
        partial(episode_state.unite_batches, gap=gap_seconds), intervals.schema
    )
    changes = intervals.groupBy("homeid").applyInPandasWithState(
        episode_state.make_state_updater(gap_seconds),
        intervals.schema,
        "episodes binary",
        "update",
        "NoTimeout",
    )
    return changes.withColumns(
        {name: from_epoch_seconds(name) for name in _EPISODE_BOUND_COLUMNS}
    )


def stream_high_use_episodes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    period: str = "month",
    min_wh: float = 500.0,
    gap_minutes: int = 90,
) -> DataFrame:
    """Group each home's readings of at least `min_wh` into episodes with gaps of at most `gap_minutes`.

    A late reading can merge two stored episodes.
    """
    changes = stream_episode_changes(
        stream_input(spark, input_dir, "readings", files_per_batch),
        min_wh,
        60 * gap_minutes,
    )
    output = OutputStore(spark, output_dir, "stream_high_use_episodes")
    merge_spec = MergeSpec(("homeid", "episode_start"), present="n_readings > 0")
    table = VersionedTable(
        spark,
        output.path("episodes"),
        PartitionSpec.by_period("episode_start", period),
        merge_spec,
    )
    return write_stream_to_table(changes, output, table, interval)
