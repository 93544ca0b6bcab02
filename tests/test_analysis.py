"""Check fitted analyses against brute-force references or optimality conditions."""

import json

import numpy as np
import pandas as pd
import pytest

from tests.support.brute_force import dense, ridge
from tests.support.compare import assert_tables_equal
from tests.support.folders import write_tables
from tests.support.limits import settings
from wattloom.plans.analysis import appliances, homes, weights
from wattloom.schemas import LABEL_COL, ROOM_KEY, TIME_COL
from wattloom.session import MAX_DIRECT_WIDTH


def read_accuracy_report(output_dir) -> dict:
    (report_path,) = (output_dir / "reports").glob("accuracy-*.json")
    return json.loads(report_path.read_text())


def test_robust_fit_minimizes_huber_loss(spark, inputs, tmp_path):
    train = dense(inputs, "physics").labelled()
    x = np.column_stack([np.ones(len(train.y)), train.columns(weights.ROBUST_FEATURES)])
    y = train.y

    def objective(w: np.ndarray) -> float:
        abs_error = np.abs(y - x @ w)
        return (
            np.where(abs_error <= 100, abs_error**2, 200 * abs_error - 10_000).sum()
            + 10 * w[1:] @ w[1:]
        )

    reference_w = np.zeros(10)
    for _ in range(60):
        weighted_xt = x.T * (100 / np.maximum(np.abs(y - x @ reference_w), 100))
        reference_w = np.linalg.solve(
            weighted_xt @ x + np.diag([0] + [10] * 9), weighted_xt @ y
        )
    actual = dict(
        weights.robust_consumption_fit(spark, inputs.path, tmp_path).collect()
    )
    assert len(actual) == 10
    actual_loss = objective(
        np.array([actual[name] for name in ("intercept", *weights.ROBUST_FEATURES)])
    )
    assert actual_loss <= objective(reference_w) * (1 + 1e-6)
    assert read_accuracy_report(tmp_path)["converged"]


def test_sparse_fit_satisfies_kkt_conditions(spark, inputs):
    train = dense(inputs, "physics").labelled()
    x, y = train.x[:, :44], train.y
    actual = (
        weights.sparse_consumption_fit(spark, inputs.path)
        .toPandas()
        .set_index("feature")
    )
    w = actual.loc[train.sources[:44], "weight"].to_numpy()
    residual = y - actual.loc["intercept", "weight"] - x @ w
    non_constant = np.ptp(x, axis=0) > 0
    neg_gradient = ((x - x.mean(axis=0)).T @ residual)[non_constant] / (
        len(y) * y.std() * x.std(axis=0)[non_constant]
    )
    assert len(actual) == 45 and (actual["selected"] == (actual["weight"] != 0)).all()
    assert abs(residual.mean()) < 1e-7 and not w[~non_constant].any()
    assert 0 < np.count_nonzero(w) < non_constant.sum()
    assert np.abs(neg_gradient).max() <= 0.02 + 1e-8
    np.testing.assert_allclose(
        neg_gradient[w[non_constant] != 0], 0.02 * np.sign(w[w != 0]), atol=1e-8
    )


def test_appliance_loads_satisfy_kkt_conditions(spark, inputs):
    readings = inputs.frame("readings")
    inventory = inputs.frame("appliances").query("powertype == 'electric'")
    y = (
        readings[np.isfinite(readings[LABEL_COL]) & (readings["type"] == "sockets")]
        .groupby("homeid")[LABEL_COL]
        .mean()
    )
    x = (
        inventory.pivot_table("number", "homeid", "appliancetype", "sum")
        .reindex(y.index)
        .fillna(0)
    )
    x = x.loc[:, (x > 0).any()]
    actual = (
        appliances.appliance_load_estimates(spark, inputs.path)
        .toPandas()
        .set_index("appliancetype")
    )
    assert actual["n_homes"].to_dict() == (x > 0).sum().to_dict()
    w = actual["wh_per_unit"]
    residual = y - actual["base_wh"].unique().item() - x @ w
    neg_gradient = x.T @ residual - 10 * w
    assert abs(residual.sum()) < 1e-6 and (w >= 0).all()
    assert (neg_gradient < 1e-4).all() and (neg_gradient[w > 0].abs() < 1e-4).all()


def test_appliance_loads_match_when_types_exceed_max_direct_width(spark, inputs):
    expected = appliances.appliance_load_estimates(spark, inputs.path).toArrow()
    with settings(spark, {MAX_DIRECT_WIDTH.key: str(expected.num_rows - 1)}):
        assert_tables_equal(
            appliances.appliance_load_estimates(spark, inputs.path), expected, atol=1e-5
        )


def test_disaggregation_sums_to_room_totals(spark, inputs):
    attributions = appliances.appliance_disaggregation(spark, inputs.path).toPandas()
    sockets = (
        inputs.frame("counted_readings")
        .query("type == 'sockets'")
        .merge(inputs.frame("rooms")[list(ROOM_KEY)])
    )
    room_totals = sockets.groupby(list(ROOM_KEY))[LABEL_COL].sum()
    np.testing.assert_allclose(
        attributions.groupby(list(ROOM_KEY))["attributed_wh"].sum(),
        room_totals,
        atol=1e-6,
    )
    inventory = (
        inputs.frame("appliances")
        .query("powertype == 'electric' and number > 0")
        .dropna(subset="appliancetype")
    )
    assert sorted(attributions["applianceid"].dropna()) == sorted(
        inventory.merge(room_totals.reset_index())["applianceid"]
    )


def test_disaggregation_recovers_known_loads(spark, tmp_path):
    """A fridge draws 40 Wh every hour and an oven 300 Wh at 18:00, on top of a 10 Wh base load."""
    counts_by_room = {
        room: {"fridge": room % 3, "oven": room // 3 % 2} for room in range(12)
    }
    readings = [
        (24 * room + hour, f"2021-01-01 {hour:02}:00:00", room, room, "sockets")
        + (10.0 + 40 * counts["fridge"] + 300 * counts["oven"] * (hour == 18),)
        for room, counts in counts_by_room.items()
        for hour in range(24)
    ]
    entries = [
        (room, kind, number)
        for room, counts in counts_by_room.items()
        for kind, number in counts.items()
    ]
    inventory = [
        (i, room, room, None, "electric", kind, None, number)
        for i, (room, kind, number) in enumerate(entries)
    ]
    rooms = [{"homeid": room, "roomid": room} for room in counts_by_room]
    folder = write_tables(
        tmp_path, {"readings": readings, "appliances": inventory, "rooms": rooms}
    )
    attributions = appliances.appliance_disaggregation(
        spark, folder.path, penalty=1e-9
    ).where("roomid = 5")
    actual = dict(attributions.select("appliancetype", "attributed_wh").collect())
    assert actual == pytest.approx(
        {"fridge": 2 * 40 * 24, "oven": 300, None: 10 * 24}, abs=1e-3
    )


def test_home_and_day_effects_minimize_objective(spark, inputs, tmp_path):
    rows = inputs.frame("usable_readings").merge(
        inputs.frame("homes")[["homeid", "location"]].dropna()
    )
    rows = rows.assign(
        day=rows[TIME_COL].dt.date, y=rows[LABEL_COL] - rows[LABEL_COL].mean()
    )
    actual = homes.home_and_day_effects(spark, inputs.path, tmp_path).toPandas()
    group_keys = {"home": ["location", "homeid"], "day": ["location", "day"]}
    for kind, keys in group_keys.items():
        effects = actual[actual["kind"] == kind].set_index(keys)
        assert effects["n_readings"].to_dict() == rows.groupby(keys).size().to_dict()
        rows[kind] = (
            effects["effect"].reindex(pd.MultiIndex.from_frame(rows[keys])).to_numpy()
        )
    rows["left"] = rows["y"] - rows["home"] - rows["day"]
    gradients = [
        rows.groupby(keys)["left"].sum() - 10 * rows.groupby(keys)[kind].first()
        for kind, keys in group_keys.items()
    ]
    # The penalty makes the objective strongly convex, so its gradient bounds the distance to the minimum.
    assert sum(gradient @ gradient for gradient in gradients) / 10 <= 1e-4 * (
        rows["left"] @ rows["left"]
    )
    assert read_accuracy_report(tmp_path)["converged"]


def test_load_shape_clusters(spark, inputs, tmp_path):
    rows = inputs.frame("usable_readings")
    means = rows.pivot_table(LABEL_COL, "homeid", rows[TIME_COL].dt.hour).dropna()
    means = means[means.sum(axis=1) > 0]
    shapes = means.div(means.sum(axis=1), axis=0).to_numpy()
    actual = (
        homes.load_shape_clusters(spark, inputs.path, tmp_path)
        .toPandas()
        .sort_values("homeid")
    )
    assert list(actual["homeid"]) == list(means.index) and list(
        actual["cluster"].unique()
    ) == [0, 1, 2, 3]
    np.testing.assert_allclose(np.stack(actual["shape"]), shapes)

    def compute_distances(clusters: np.ndarray) -> np.ndarray:
        centroids = (
            shapes[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)
        )
        return np.stack(
            [np.linalg.norm(shapes - centroid, axis=1) for centroid in centroids]
        )

    clusters = actual["cluster"].to_numpy()
    np.testing.assert_allclose(
        actual["distance"],
        compute_distances(clusters)[clusters, np.arange(len(shapes))],
        atol=1e-12,
    )
    assert (compute_distances(clusters).argmin(axis=0) == clusters).mean() >= 0.99
    saved_centroids = pd.read_parquet(tmp_path / "centres").sort_values("cluster")
    np.testing.assert_allclose(
        np.stack(saved_centroids["centre"]),
        [shapes[clusters == cluster].mean(axis=0) for cluster in range(4)],
    )

    rng = np.random.default_rng(1)
    for _ in range(50):
        reference_clusters = rng.integers(4, size=len(shapes))
        for _ in range(20):
            reference_clusters = compute_distances(reference_clusters).argmin(axis=0)
        assert (actual["distance"] ** 2).sum() <= 1.1 * (
            compute_distances(reference_clusters).min(axis=0) ** 2
        ).sum()
