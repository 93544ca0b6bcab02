"""Feature tables (numeric columns plus an array of one-hot indicator positions) and the layouts that describe them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_size, col, count, count_if, expr

from wattloom.features.vocabulary import Vocabulary, count_rows_per_split
from wattloom.functions.arrays import as_array, is_array_or_vector
from wattloom.functions.numbers import is_finite
from wattloom.functions.sql_text import quoted
from wattloom.operators.columns import cast_and_fill_features
from wattloom.operators.lookup import Lookup
from wattloom.schemas import LABEL_COL, SCORE, TRAIN
from wattloom.session import run_concurrently
from wattloom.sources.files import Files
from wattloom.sources.outputs import OutputStore

MAX_DENSE_COLUMNS = 10_000

_SHAPE_FILE = "_shape.json"


def first_complete_values(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the values of the first row with no nulls in `columns`, or an empty dict if there is none."""
    non_null_df = df.selectExpr(*map(quoted, columns)).where(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    )
    return dict(zip(columns, map(float, non_null_df.first() or ())))


@dataclass(frozen=True, eq=False)
class Layout:
    """The feature order of a table: numeric columns first, then the vocabulary's indicators.

    For a pre-assembled matrix, the numeric features are elements of the array or vector column named by `packed`.
    """

    numeric: tuple[str, ...]
    vocabulary: Vocabulary
    packed: str | None = None

    @classmethod
    def of_numbers(cls, spark: SparkSession, numeric_cols: Sequence[str]) -> Layout:
        return cls(tuple(numeric_cols), Vocabulary.of_levels(spark, {}))

    @property
    def spark(self) -> SparkSession:
        return self.vocabulary.table.sparkSession

    @property
    def width(self) -> int:
        return len(self.numeric) + self.vocabulary.width

    @property
    def names(self) -> tuple[str, ...]:
        """The names of the numeric features and the categorical columns."""
        return (*self.numeric, *self.vocabulary.sizes)

    def same_as(self, other: Layout) -> bool:
        return self.numeric == other.numeric and self.vocabulary.same_as(
            other.vocabulary
        )

    def save(self, path: str, listing: bool = False) -> None:
        """Write the layout, including the indicator table if `listing` is set or any column is high-cardinality."""
        vocabulary = self.vocabulary
        if listing or vocabulary.wide_columns:
            vocabulary.named().write.parquet(f"{path}/indicators")
        metadata = {
            "numeric": self.numeric,
            "sizes": vocabulary.sizes,
            "inline": vocabulary.inline,
            "packed": self.packed,
        }
        Files(self.spark).write_json(f"{path}/layout.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Layout:
        metadata = Files(spark).read_json(f"{path}/layout.json")
        if len(metadata["inline"]) == len(metadata["sizes"]):
            vocabulary = Vocabulary.of_levels(spark, metadata["inline"])
        else:
            vocabulary = Vocabulary(
                metadata["sizes"],
                metadata["inline"],
                spark.read.parquet(f"{path}/indicators"),
            )
        return cls(tuple(metadata["numeric"]), vocabulary, metadata.get("packed"))


@dataclass(frozen=True, eq=False)
class UnjoinedFeatures:
    """A feature table before the join: `rows` with row-level numeric features and `_own` indicators, and the `dwellings` lookup."""

    rows: DataFrame
    dwellings: Lookup

    def where(self, condition: Column | str) -> UnjoinedFeatures | None:
        """Filter the rows, or return None if the condition references columns that only exist after the join."""
        try:
            # The alias stops Spark from resolving the condition against columns dropped earlier in the plan.
            return replace(self, rows=self.rows.alias("own").where(condition))
        except AnalysisException:
            return None


@dataclass(frozen=True, eq=False)
class FeatureTable:
    """Rows with a finite double for each numeric feature and an `indicators` array. Other columns are passed through.

    `origin` holds a typical value for features that may be far from 0. Fitting centers on these values so
    that sums of squares keep their precision, and falls back to the first row if `origin` is not set.

    If joining the home and room features requires a shuffle, `unjoined` holds the same table before that join.
    """

    rows: DataFrame
    layout: Layout
    origin: Mapping[str, float] | None = None
    unjoined: UnjoinedFeatures | None = None

    @classmethod
    def from_columns(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
    ) -> FeatureTable:
        """Build a feature table from columns of any DataFrame, fitting the levels of `categorical_cols` on it.

        An array or ML vector column is treated as a pre-assembled matrix and must be the only feature column.
        """
        if any(is_array_or_vector(df, name) for name in numeric_cols):
            if len(numeric_cols) > 1 or categorical_cols:
                raise ValueError("an array or vector has to hold all the features")
            return cls.from_matrix(df, *numeric_cols)
        if LABEL_COL in numeric_cols:
            raise ValueError(f"{LABEL_COL} is the label and cannot be a feature")
        return cls.in_layout(
            df,
            Layout(
                tuple(numeric_cols),
                Vocabulary.fit(
                    categorical_cols, count_rows_per_split(df, *categorical_cols)
                ),
            ),
        )

    @classmethod
    def from_matrix(cls, df: DataFrame, column: str) -> FeatureTable:
        """Build a feature table from an array or vector column, for `Ridge` and the MLlib regressors.

        The width is inferred from the first non-null row, and all other rows must match it.
        """
        (width,) = df.select(array_size(as_array(df, column))).dropna().first() or (0,)
        names = tuple(f"{column}[{i}]" for i in range(width))
        return cls.in_layout(
            df, replace(Layout.of_numbers(df.sparkSession, names), packed=column)
        )

    @classmethod
    def in_layout(cls, df: DataFrame, layout: Layout) -> FeatureTable:
        """Cast and encode the columns of `df` to match `layout`, filling missing or non-finite numbers with 0."""
        return cls(
            layout.vocabulary.with_indicators(
                cast_and_fill_features(df, dict.fromkeys(layout.numeric, 0.0))
            ),
            layout,
        )

    def where(self, condition: Column | str) -> FeatureTable:
        return replace(
            self,
            rows=self.rows.where(condition),
            unjoined=self.unjoined and self.unjoined.where(condition),
        )

    def split(self, name: str) -> FeatureTable:
        return self.where(col("split") == name)

    def published(self) -> DataFrame:
        """Select the output columns in order: split, row ID, features and label."""
        return self.rows.selectExpr(
            "split",
            "row_id",
            *map(quoted, self.layout.numeric),
            "indicators",
            LABEL_COL,
        )

    def design(self) -> DataFrame:
        """Add the sparse design matrix as `positions` and `values`: intercept, numeric features, then active indicators."""
        numeric_exprs = ["1D", *map(quoted, self.layout.numeric)]
        positions = f"concat(sequence(0, {len(numeric_exprs) - 1}), transform(indicators, at -> at + {len(numeric_exprs)}))"
        values = f"concat(array({', '.join(numeric_exprs)}), array_repeat(1D, size(indicators)))"
        return self.rows.withColumns(
            {"positions": expr(positions), "values": expr(values)}
        )

    def dense(self) -> DataFrame:
        """Expand the indicators into named 0/1 columns, for tools that need a dense matrix."""
        vocabulary = self.layout.vocabulary
        if vocabulary.width > MAX_DENSE_COLUMNS:
            raise ValueError(
                f"{vocabulary.width} indicators are too many for a column each; use `design` or a vector"
            )
        passthrough_cols = [
            name
            for name in self.rows.columns
            if name != "indicators" and name not in vocabulary.sizes
        ]
        used_names = {name.lower() for name in passthrough_cols}
        indicator_exprs = []
        for position, name in sorted(
            vocabulary.named().select("position", "feature").collect()
        ):
            # Spark column names are case-insensitive, so 'Lounge' and 'lounge' would collide without a suffix.
            while name.lower() in used_names:
                name = f"{name}#{position}"
            used_names.add(name.lower())
            indicator_exprs.append(
                f"CAST(array_contains(indicators, {position}) AS DOUBLE) AS {quoted(name)}"
            )
        return self.rows.selectExpr(*map(quoted, passthrough_cols), *indicator_exprs)


class FeatureFolder:
    """A persisted feature table: the `train` and `score` splits, and the `layout` with indicator names and positions."""

    PARTS = ("layout", TRAIN, SCORE)

    def __init__(self, output: OutputStore):
        self.output = output

    def save(self, features: FeatureTable) -> FeatureTable:
        """Write all parts, report each split's shape and return a table backed by the written files."""
        _, train_df, score_df = self._write(features, self.PARTS)
        return replace(features, rows=train_df.unionByName(score_df), unjoined=None)

    def missing_parts(self) -> list[str]:
        return [part for part in self.PARTS if not self.output.has(part)]

    def complete(self, build_features: Callable[[], FeatureTable]) -> None:
        """Write the parts that an earlier run left unfinished; `build_features` is only called if there are any."""
        if missing := self.missing_parts():
            self._write(build_features(), missing)

    def shape(self, split: str) -> dict[str, int]:
        """Return a saved split's `n_rows`, `n_features` and `n_labelled`, as recorded at write time."""
        return self.output.files.read_json(self.output.path(f"{split}/{_SHAPE_FILE}"))

    def load(self) -> FeatureTable:
        spark = self.output.spark
        df = spark.read.parquet(self.output.path(TRAIN), self.output.path(SCORE))
        return FeatureTable(df, Layout.load(spark, self.output.path("layout")))

    def _write(self, features: FeatureTable, parts: Sequence[str]) -> list:
        def write_part(part: str) -> DataFrame | None:
            if part == "layout":
                with self.output.drafting(part) as temp_path:
                    return features.layout.save(temp_path, listing=True)
            df = features.split(part).published()
            observation = Observation()
            metrics = count("*").alias("n_rows"), count_if(is_finite(LABEL_COL)).alias(
                "n_labelled"
            )
            with self.output.drafting(part) as temp_path:
                df.observe(observation, *metrics).write.parquet(temp_path)
                self.output.files.write_json(
                    f"{temp_path}/{_SHAPE_FILE}",
                    {"n_features": features.layout.width, **observation.get},
                )
            self.output.report(f"{part}_shape", **self.shape(part))
            return self.output.spark.read.schema(df.schema).parquet(
                self.output.path(part)
            )

        return run_concurrently(
            self.output.spark, *(partial(write_part, part) for part in parts)
        )
