"""Store linear model weights and use them to score feature rows."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wattloom.features.table import Layout
from wattloom.features.vocabulary import Vocabulary
from wattloom.functions.arrays import weighted_sum
from wattloom.functions.sql_text import double_array_literal, double_literal, quoted
from wattloom.models.variables import in_spans_sql
from wattloom.operators.lookup import Lookup
from wattloom.session import MAX_DIRECT_WIDTH
from wattloom.sources.files import Files
from wattloom.sources.staging import create_df_from_columns, create_df_from_rows

# A solver fails if it has not converged after this many iterations.
MAX_STEPS = 10_000


class NotConverged(ArithmeticError):
    """Raised when a solver fails to reach its tolerance, so that an unconverged fit is never used."""


@dataclass(frozen=True)
class SolverAccuracy:
    """Solver convergence metrics. `error` is a relative error and is compared with `tolerance`."""

    method: str
    steps: int
    error: float
    tolerance: float

    @property
    def converged(self) -> bool:
        return bool(self.error <= self.tolerance)

    def required(self) -> SolverAccuracy:
        if not self.converged:
            raise NotConverged(str(self))
        return self

    def facts(self) -> dict:
        return {"converged": self.converged, **vars(self)}


@dataclass(frozen=True, eq=False)
class LinearWeights:
    """An intercept and a weight for each feature of `layout`.

    `indicators` is an array indexed by position for a narrow model, or a lookup table of `position` and `weight`
    for a model too wide to fit in memory. Positions missing from the lookup table have weight 0.
    """

    layout: Layout
    intercept: float
    numeric: np.ndarray
    indicators: np.ndarray | Lookup
    accuracy: SolverAccuracy

    @classmethod
    def of_vector(
        cls,
        layout: Layout,
        intercept: float,
        vector: np.ndarray,
        accuracy: SolverAccuracy,
    ) -> LinearWeights:
        return cls(
            layout, float(intercept), *np.split(vector, [len(layout.numeric)]), accuracy
        )

    @classmethod
    def zeros(cls, layout: Layout) -> LinearWeights:
        """Return a model that always predicts 0, for use when there is no training data."""
        if layout.vocabulary.width <= MAX_DIRECT_WIDTH.of(layout.spark):
            zero_weights = np.zeros(layout.vocabulary.width)
        else:
            zero_weights = Lookup(
                create_df_from_rows(layout.spark, [], "position int, weight double"),
                0,
                {},
                ("position",),
            )
        return cls(
            layout,
            0.0,
            np.zeros(len(layout.numeric)),
            zero_weights,
            SolverAccuracy("none", 0, 0.0, 0.0),
        )

    @property
    def is_narrow(self) -> bool:
        return isinstance(self.indicators, np.ndarray)

    def indicator_table(self) -> DataFrame:
        if not self.is_narrow:
            return self.indicators.table
        positions = np.arange(len(self.indicators), dtype=np.int32)
        return create_df_from_columns(
            self.layout.spark,
            [positions, self.indicators],
            "position int, weight double",
        )

    def vector(self) -> np.ndarray:
        """Return all weights as a dense vector ordered by position, like the coefficients of a `pyspark.ml` model."""
        positions, values = (
            column.to_numpy() for column in self.indicator_table().toArrow().columns
        )
        return np.concatenate(
            [self.numeric, np.bincount(positions, values, self.layout.vocabulary.width)]
        )

    def listing(self) -> DataFrame:
        """Return one row per weight, with its `feature` name and `kind` (intercept, numeric, level or null)."""
        numeric_rows = [
            (name, "numeric", float(weight))
            for name, weight in zip(self.layout.numeric, self.numeric)
        ]
        rows = [("intercept", "intercept", self.intercept), *numeric_rows]
        weights_df = create_df_from_rows(
            self.layout.spark, rows, "feature string, kind string, weight double"
        )
        if not self.layout.vocabulary.width:
            return weights_df
        levels_df = self.layout.vocabulary.named().join(
            self.indicator_table(), "position", "left"
        )
        kind_expr = "IF(level IS NULL, 'null', 'level') AS kind"
        return weights_df.unionByName(
            levels_df.selectExpr("feature", kind_expr, "coalesce(weight, 0D) AS weight")
        )

    def part(self, names: Collection[str], intercept: float = 0.0) -> LinearWeights:
        """Keep the weights of the named numeric features and encoded columns, zero the rest, and set `intercept`."""
        numeric = self.numeric * [name in names for name in self.layout.numeric]
        vocab = self.layout.vocabulary
        if self.is_narrow:
            indicators = self.indicators * np.repeat(
                [name in names for name in vocab.sizes], [*vocab.sizes.values()]
            )
        else:
            predicate = in_spans_sql(
                "position",
                [span for name, span in vocab.spans.items() if name in names],
            )
            indicators = self.indicators.derive(self.indicators.table.where(predicate))
        return replace(
            self, intercept=intercept, numeric=numeric, indicators=indicators
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col` as the intercept plus the weighted sum of the features. The result may be negative."""
        if self.layout.packed:
            return df.withColumn(
                output_col,
                weighted_sum(df, self.layout.packed, self.intercept, self.numeric),
            )
        terms = [double_literal(self.intercept)]
        terms += [
            f"{double_literal(w)} * {quoted(name)}"
            for name, w in zip(self.layout.numeric, self.numeric)
            if w
        ]
        if not self.is_narrow:
            summed_df = _with_indicator_sum(df, self.indicators, self.layout.vocabulary)
            return summed_df.withColumn(
                output_col, expr(_balanced_sum_sql([*terms, "_indicator_sum"]))
            ).drop("_indicator_sum")
        if self.indicators.any():
            terms.append(
                f"aggregate(indicators, 0D, (total, at) -> total + {double_array_literal(self.indicators)}[at])"
            )
        return df.withColumn(output_col, expr(_balanced_sum_sql(terms)))

    def save(self, path: str) -> None:
        if not self.is_narrow:
            self.indicators.table.write.parquet(f"{path}/indicator_weights")
        payload = {
            "intercept": self.intercept,
            "numeric": dict(zip(self.layout.numeric, self.numeric.tolist())),
            "indicators": self.indicators.tolist() if self.is_narrow else None,
            "accuracy": vars(self.accuracy),
        }
        Files(self.layout.spark).write_json(f"{path}/weights.json", payload)

    @classmethod
    def load(cls, layout: Layout, path: str) -> LinearWeights:
        payload = Files(layout.spark).read_json(f"{path}/weights.json")
        if payload["indicators"] is None:
            indicators = Lookup.of(
                layout.spark.read.parquet(f"{path}/indicator_weights"), "position"
            )
        else:
            indicators = np.array(payload["indicators"])
        numeric = np.array([payload["numeric"][name] for name in layout.numeric])
        return cls(
            layout,
            payload["intercept"],
            numeric,
            indicators,
            SolverAccuracy(**payload["accuracy"]),
        )


def _balanced_sum_sql(terms: list[str]) -> str:
    """Sum SQL terms as a balanced expression tree; a long chain would overflow the Spark analyser's stack."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"


def _with_indicator_sum(df: DataFrame, weights: Lookup, vocab: Vocabulary) -> DataFrame:
    """Add `_indicator_sum`, using one join per high-cardinality column and inlining all other weights as literals."""
    terms = [_narrow_indicator_sum_sql(weights.table, vocab)]
    for span in (vocab.spans[name] for name in vocab.wide_columns):
        span_weights_df = weights.table.where(
            in_spans_sql("position", [span])
        ).selectExpr("position AS _at", f"weight AS _w{span[0]}")
        keyed_df = df.withColumn(
            "_at",
            expr(f"get(filter(indicators, at -> {in_spans_sql('at', [span])}), 0)"),
        )
        df = Lookup(span_weights_df, len(span), {}, ("_at",)).attach(keyed_df)
        terms.append(f"coalesce(_w{span[0]}, 0D)")
    weight_cols = (f"_w{vocab.spans[name][0]}" for name in vocab.wide_columns)
    return df.withColumn("_indicator_sum", expr(_balanced_sum_sql(terms))).drop(
        "_at", *weight_cols
    )


def _narrow_indicator_sum_sql(weights: DataFrame, vocab: Vocabulary) -> str:
    bounds = [
        0,
        *(
            bound
            for name in vocab.wide_columns
            for bound in (vocab.spans[name].start, vocab.spans[name].stop)
        ),
    ]
    narrow_spans = [
        range(start, stop)
        for start, stop in batched([*bounds, vocab.width], 2)
        if start < stop
    ]
    weight_by_position = dict(
        weights.where(in_spans_sql("position", narrow_spans))
        .select("position", "weight")
        .collect()
    )
    literals = (
        double_array_literal(
            [weight_by_position.get(position, 0.0) for position in span]
        )
        for span in narrow_spans
    )
    lookup_exprs = [
        f"get({literal}, at - {span.start})"
        for literal, span in zip(literals, narrow_spans)
    ]
    return f"aggregate(indicators, 0D, (total, at) -> total + coalesce({', '.join([*lookup_exprs, '0D'])}))"
