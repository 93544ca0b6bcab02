"""Brute-force reference models fitted on a dense in-memory matrix."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from tests.support.folders import InputFolder
from wattloom.schemas import LABEL_COL, TIME_COL


@dataclass(frozen=True)
class ReferenceFit:
    intercept: float
    weights: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(self.intercept + x @ self.weights, 0.0)


def ridge(x: np.ndarray, y: np.ndarray, penalty: float = 10.0) -> ReferenceFit:
    """Fit ridge regression by least squares on a penalty-augmented matrix, without forming the normal equations."""
    if not len(y):
        return ReferenceFit(0.0, np.zeros(x.shape[1]))
    x_augmented = np.vstack([x - x.mean(axis=0), np.sqrt(penalty) * np.eye(x.shape[1])])
    y_augmented = np.concatenate([y - y.mean(), np.zeros(x.shape[1])])
    weights = np.linalg.lstsq(
        x_augmented, y_augmented, rcond=1e-15 if penalty else 1e-11
    )[0]
    return ReferenceFit(y.mean() - x.mean(axis=0) @ weights, weights)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@dataclass(frozen=True)
class DenseFeatures:
    """A feature table as a dense matrix. `sources` names the numeric or categorical source of each matrix column."""

    rows: pd.DataFrame
    x: np.ndarray
    sources: np.ndarray

    @property
    def y(self) -> np.ndarray:
        return self.rows[LABEL_COL].to_numpy()

    def where(self, mask) -> DenseFeatures:
        mask = np.asarray(mask)
        return DenseFeatures(
            self.rows[mask].reset_index(drop=True), self.x[mask], self.sources
        )

    def without(self, names) -> DenseFeatures:
        mask = ~np.isin(self.sources, list(names))
        return DenseFeatures(self.rows, self.x[:, mask], self.sources[mask])

    def columns(self, names) -> np.ndarray:
        return self.x[:, [list(self.sources).index(name) for name in names]]

    def labelled(self) -> DenseFeatures:
        return self.where(np.isfinite(self.y))

    def dated(self) -> DenseFeatures:
        return self.where(np.isfinite(self.y) & self.rows[TIME_COL].notna())

    def scoring(self) -> DenseFeatures:
        return self.where(self.rows["split"] == "score")

    def folds(self) -> np.ndarray:
        return self.rows[TIME_COL].to_numpy().astype("datetime64[D]").astype(int) % 5

    def holdout(self) -> tuple[DenseFeatures, DenseFeatures]:
        dated = self.dated()
        return dated.where(dated.folds() != 0), dated.where(dated.folds() == 0)

    def ridge(self, penalty: float = 10.0) -> ReferenceFit:
        return ridge(self.x, self.y, penalty)

    def forecast(self) -> pd.DataFrame:
        scoring = self.scoring()
        return pd.DataFrame(
            {
                "id": scoring.rows["row_id"],
                "predicted": self.labelled().ridge().predict(scoring.x),
            }
        )


@cache
def dense(
    inputs: InputFolder, recipe: str, without: tuple[str, ...] = ()
) -> DenseFeatures:
    """Build a recipe's features from its reference SQL, along with the raw and joined columns of the same rows."""
    features = inputs.frame(f"{recipe}_features")
    numeric_cols = list(features.columns[2:-2])
    levels = inputs.frame(
        {"physics": "category_levels", "cyclic": "category_vocabulary"}.get(
            recipe, "text_levels"
        )
    )
    encoded_cols = levels.sort_values("position")["column_name"].to_numpy()
    one_hot = np.zeros((len(features), len(encoded_cols)), dtype=bool)
    one_hot[
        np.repeat(features.index, features["indicators"].map(len)),
        np.concatenate(features["indicators"]),
    ] = True
    mask = ~np.isin(encoded_cols, without)
    rows = features[["split", "row_id"]].merge(inputs.frame("joined_rows"), how="left")
    return DenseFeatures(
        rows,
        np.hstack([features[numeric_cols].to_numpy(), one_hot[:, mask]]),
        np.array([*numeric_cols, *encoded_cols[mask]]),
    )
