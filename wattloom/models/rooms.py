"""Non-linear regressors that learn per-room patterns from physics features.

Parameters are stored per room in a table that grows with the data, so they are joined, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, percentile_approx

from wattloom.features.table import FeatureTable
from wattloom.functions.physics import heating_degrees
from wattloom.models.meter_sums import centred_sum_sql, product_sums
from wattloom.models.regressor import Regressor
from wattloom.operators.lookup import Lookup
from wattloom.schemas import LABEL_COL, ROOM_KEY
from wattloom.session import run_concurrently
from wattloom.sources.staging import stage

# Physics features used by these regressors.
ROOM_FEATURES = (*ROOM_KEY, "hour", "temperature")


class _TwoLevelRegressor(Regressor):
    """Base class for regressors with global parameters (`common`) refined by per-room parameters (`own`)."""

    common: Lookup | None = None
    own: Lookup | None = None

    @property
    def is_fitted(self) -> bool:
        return self.common is not None and self.common.n_rows > 0

    def _save_state(self, path: str) -> None:
        self.common.table.write.parquet(f"{path}/common")
        self.own.table.write.parquet(f"{path}/own")

    def _load_state(self, path: str) -> None:
        tables = (
            self.layout.spark.read.parquet(f"{path}/{name}")
            for name in ("common", "own")
        )
        self.common, self.own = map(self._keyed, tables)

    @staticmethod
    def _keyed(params_df: DataFrame) -> Lookup:
        """Build a lookup in which underscore-prefixed columns are fitted parameters and the rest are join keys."""
        return Lookup.of(
            params_df, *(name for name in params_df.columns if not name.startswith("_"))
        )

    def _joined_estimate(
        self, df: DataFrame, output_col: str, prediction_sql: str
    ) -> DataFrame:
        param_cols = [
            name
            for lookup in (self.common, self.own)
            for name in lookup.table.columns
            if name.startswith("_")
        ]
        return (
            self.own.attach(self.common.attach(df))
            .withColumn(output_col, expr(prediction_sql))
            .drop(*param_cols)
        )


class RoomProfiles(_TwoLevelRegressor):
    """A varying-coefficient model with a daily profile and a heating response, both adjusted per room.

    Fits a regression on heating degrees below `base` for each hour of the day, then a per-room regression
    on the residuals, then per-room hourly offsets. `shrinkage` is the number of readings at which a
    room's own data gets half weight. Unseen rooms fall back to the global profile.
    """

    def __init__(self, base: float = 16.0, shrinkage: float = 8.0):
        self.base, self.shrinkage = base, shrinkage

    def settings(self) -> dict:
        return {"base": self.base, "shrinkage": self.shrinkage}

    def _learn(self, train: FeatureTable) -> None:
        samples_df = self._with_cold(train.rows).selectExpr(
            *ROOM_KEY, "hour", "_cold AS x", f"{LABEL_COL} AS y"
        )
        room_hour_sums = stage(
            samples_df.groupBy(*ROOM_KEY, "hour").agg(*product_sums(["x", "y"]))
        ).table
        sum_aggs = [
            F.sum(name).alias(name)
            for name in ("n", "sum_x", "sum_y", "sum_x_x", "sum_x_y")
        ]
        slope_sql = f"{centred_sum_sql('x', 'y')} / ({centred_sum_sql('x', 'x')} + {10 * self.shrinkage + 1e-9})"

        hourly_sums = room_hour_sums.groupBy("hour").agg(*sum_aggs)
        self.common = self._keyed(
            hourly_sums.selectExpr(
                "hour",
                f"{slope_sql} AS _slope",
                f"(sum_y - {slope_sql} * sum_x) / n AS _level",
            )
        )
        residual_sums = self.common.attach(room_hour_sums).withColumns(
            {
                "sum_y": expr("sum_y - _level * n - _slope * sum_x"),
                "sum_x_y": expr("sum_x_y - _level * sum_x - _slope * sum_x_x"),
            }
        )
        room_params = (
            residual_sums.groupBy(*ROOM_KEY)
            .agg(
                *sum_aggs, expr("collect_list(struct(hour, n, sum_x, sum_y)) AS hours")
            )
            .withColumn("_own_slope", expr(slope_sql))
            .withColumn(
                "_own_level",
                expr(f"sum_y / (n + {self.shrinkage}) - _own_slope * sum_x / n"),
            )
        )
        offset_sql = f"(h.sum_y - _own_level * h.n - _own_slope * h.sum_x) / (h.n + {self.shrinkage})"
        hourly_offsets_sql = f"transform(sequence(0, 23), at -> get(transform(filter(hours, h -> h.hour = at), h -> {offset_sql}), 0))"
        self.own = self._keyed(
            room_params.selectExpr(
                *ROOM_KEY,
                "_own_level",
                "_own_slope",
                f"{hourly_offsets_sql} AS _offsets",
            )
        )

    def _with_cold(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_cold", heating_degrees(col("temperature"), self.base))

    def _estimate(self, df: DataFrame, output_col: str) -> DataFrame:
        terms = (
            "_level + _slope * _cold",
            "_own_level + _own_slope * _cold",
            "get(_offsets, CAST(hour AS INT))",
        )
        prediction_sql = " + ".join(f"coalesce({term}, 0D)" for term in terms)
        return self._joined_estimate(
            self._with_cold(df), output_col, prediction_sql
        ).drop("_cold")


class RoomQuantiles(_TwoLevelRegressor):
    """Predicts the given `quantile` of a room's readings for each quarter of the day.

    Rooms with fewer than `min_readings` in a quarter fall back to the quantile across all rooms.
    """

    def __init__(self, quantile: float = 0.9, min_readings: int = 30):
        self.quantile = quantile
        self.min_readings = min_readings

    def settings(self) -> dict:
        return {"quantile": self.quantile, "min_readings": self.min_readings}

    def _learn(self, train: FeatureTable) -> None:
        df = self._with_quarter(train.rows)
        quantile_agg = percentile_approx(LABEL_COL, self.quantile, 1000)
        global_df = df.groupBy("day_quarter").agg(quantile_agg.alias("_bound"))
        per_room_df = df.groupBy(*ROOM_KEY, "day_quarter").agg(
            quantile_agg.alias("_own_bound"), count("*").alias("n")
        )
        per_room_df = per_room_df.where(col("n") >= self.min_readings).drop("n")
        self.common, self.own = run_concurrently(
            df.sparkSession,
            lambda: self._keyed(global_df),
            lambda: self._keyed(per_room_df),
        )

    @staticmethod
    def _with_quarter(df: DataFrame) -> DataFrame:
        return df.withColumn("day_quarter", floor(col("hour") / 6))

    def _estimate(self, df: DataFrame, output_col: str) -> DataFrame:
        max_bound = self.common.table.agg(F.max("_bound")).first()[0]
        prediction_sql = f"coalesce(_own_bound, _bound, {max_bound!r}D)"
        return self._joined_estimate(
            self._with_quarter(df), output_col, prediction_sql
        ).drop("day_quarter")
