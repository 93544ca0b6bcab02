"""Test that sketch-based jobs stay within their error bounds."""

import numpy as np
import pandas as pd

from wattloom.plans.preparation.levels import approx_encoding_width
from wattloom.plans.usage.demand import (
    approx_active_meters,
    approx_consumption_quantiles,
)
from wattloom.schemas import LABEL_COL, METER_KEY, TIME_COL


def test_approx_quantiles_are_observed_values_within_rank_error(spark, inputs):
    joined_pdf = inputs.frame("joined_rows").fillna({"location": "?", "room_type": "?"})
    groups = joined_pdf[np.isfinite(joined_pdf[LABEL_COL])].groupby(
        ["location", "room_type"]
    )[LABEL_COL]
    actual = approx_consumption_quantiles(spark, inputs.path).fillna("?").collect()
    assert len(actual) == groups.ngroups
    for location, room_type, n, *estimates in actual:
        group = groups.get_group((location, room_type))
        assert n == len(group)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = (group < estimate).sum() + 1
            max_rank = (group <= estimate).sum()
            assert (
                min_rank <= max_rank
                and min_rank - 0.001 * n - 1 <= quantile * n <= max_rank + 0.001 * n + 1
            )


def test_active_meters(spark, inputs):
    readings_pdf = inputs.frame("usable_readings")
    days = readings_pdf[TIME_COL].dt.floor("D")
    meter_ids = readings_pdf.groupby(list(METER_KEY)).ngroup()
    actual = approx_active_meters(spark, inputs.path).collect()
    assert {
        pd.Timestamp(row["day"]): row["n_readings"] for row in actual
    } == days.value_counts().to_dict()
    for row in actual:
        for window_days in (1, 7, 28):
            window_end = pd.Timestamp(row["day"])
            exact = meter_ids[
                days.between(
                    window_end - pd.Timedelta(days=window_days - 1), window_end
                )
            ].nunique()
            assert abs(row[f"meters_{window_days}d"] - exact) <= max(0.03 * exact, 1)


def test_encoding_width(spark, inputs):
    levels = inputs.frame("text_levels").query("place <= 21").dropna(subset="level")
    exact = (
        levels.assign(n=levels["n_train"] + levels["n_score"])
        .groupby("column_name")["n"]
        .agg(["sum", "size"])
    )
    actual = (
        approx_encoding_width(spark, inputs.path, max_levels=15)
        .toPandas()
        .set_index("column_name")
    )
    exact = exact.reindex(actual.index, fill_value=0)
    assert len(actual) == 21 and (actual["n_filled"] == exact["sum"]).all()
    assert ((actual["n_levels"] - exact["size"]).abs() <= 0.03 * exact["size"]).all()
    assert (actual["too_wide"] == (actual["n_levels"] > 15)).all()
