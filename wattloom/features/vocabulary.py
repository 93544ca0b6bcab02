"""One-hot encoding with the levels stored in a DataFrame, to support columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr

from wattloom.functions.sql_text import quoted, text_literal
from wattloom.operators.lookup import Lookup
from wattloom.operators.ranks import with_running_counts
from wattloom.schemas import SCORE, TRAIN
from wattloom.sources.staging import (
    StagedTable,
    create_df_from_rows,
    stage,
    stage_with_metrics,
)

# Columns within both limits are encoded with an inline CASE expression; the rest use a join.
MAX_INLINE_LEVELS = 64
MAX_INLINE_BYTES = 32_768

_COUNT_COLUMNS = ("n_train", "n_score")


def split_count_aggs(df: DataFrame) -> list[Column]:
    """Return aggregates that count the rows in each split. Without a `split` column, all rows count as training rows."""
    split_expr = "split" if "split" in df.columns else f"'{TRAIN}'"
    return [
        expr(f"count_if({split_expr} = '{split}') AS {name}")
        for split, name in zip((TRAIN, SCORE), _COUNT_COLUMNS)
    ]


def count_rows_per_split(df: DataFrame, *columns: str) -> DataFrame:
    """Count the rows in each split, grouped by `columns`."""
    return df.groupBy(*map(quoted, columns)).agg(*split_count_aggs(df))


def count_levels(columns: Sequence[str], *count_dfs: DataFrame) -> DataFrame:
    """Sum `n_train` and `n_score` per `column_name` and `level`, including the null level.

    `count_dfs` are results of `count_rows_per_split`, possibly joined to side tables, that together cover `columns`.
    """
    unpivoted_dfs = (
        df.unpivot(
            list(_COUNT_COLUMNS),
            [quoted(name) for name in columns if name in df.columns],
            "column_name",
            "level",
        )
        for df in count_dfs
    )
    totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .groupBy("column_name", "level")
        .agg(*totals)
    )


def _column_name_filter(names: Sequence[str]) -> str:
    return (
        f"column_name IN ({', '.join(map(text_literal, names))})" if names else "false"
    )


def _ranges(sizes: dict[str, int]) -> dict[str, range]:
    return {
        name: range(end - size, end)
        for (name, size), end in zip(sizes.items(), accumulate(sizes.values()))
    }


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A mapping from categorical levels to zero-based indicator positions.

    Positions are ordered by column, then by level in code-point order. Every column ends with a null indicator.

    `sizes` holds the number of indicators per column. `table` lists them all (`position`, `column_name`, `level`),
    and `inline` holds a driver-side copy of the non-null levels of low-cardinality columns.
    """

    sizes: dict[str, int]
    inline: dict[str, list[str]]
    table: DataFrame

    @classmethod
    def fit(cls, columns: Sequence[str], *count_dfs: DataFrame) -> Vocabulary:
        """Fit on the levels that occur in `count_dfs` (see `count_levels`). `table` retains their counts."""
        spark = count_dfs[0].sparkSession
        if not columns:
            return cls.of_levels(spark, {})
        null_exprs = [f"CAST(NULL AS STRING) AS {quoted(name)}" for name in columns]
        null_levels_df = create_df_from_rows(
            spark, [(0, 0)], "n_train bigint, n_score bigint"
        ).selectExpr("*", *null_exprs)
        level_stats = ", ".join(
            f"array(count_if({predicate}), sum(IF({predicate}, coalesce(octet_length(level), 0), 0)))"
            for predicate in (_column_name_filter([name]) for name in columns)
        )
        staged_levels, metrics = stage_with_metrics(
            count_levels(columns, *count_dfs, null_levels_df),
            extents=expr(f"array({level_stats})"),
        )
        level_stats = dict(zip(columns, metrics["extents"]))
        sizes = {name: count for name, (count, _) in level_stats.items()}

        inline = {
            name: []
            for name, (n_levels, n_bytes) in level_stats.items()
            if n_levels <= MAX_INLINE_LEVELS and n_bytes <= MAX_INLINE_BYTES
        }
        inline_levels_df = staged_levels.table.where(
            f"level IS NOT NULL AND {_column_name_filter(list(inline))}"
        ).select("column_name", "level")
        for name, level in sorted(inline_levels_df.collect()):
            inline[name].append(level)

        offset_cases = " ".join(
            f"WHEN {text_literal(name)} THEN {span.start}"
            for name, span in _ranges(sizes).items()
        )
        ranked_df = with_running_counts(
            staged_levels, ["column_name"], [asc_nulls_last("level")]
        )
        position_expr = (
            f"CAST(n_before + CASE column_name {offset_cases} END AS INT) AS position"
        )
        return cls(
            sizes,
            inline,
            ranked_df.selectExpr(
                position_expr, "column_name", "level", *_COUNT_COLUMNS
            ),
        )

    @classmethod
    def of_levels(cls, spark: SparkSession, levels: dict[str, list[str]]) -> Vocabulary:
        """Build a vocabulary from known, already sorted levels."""
        entries = [
            (name, level)
            for name, column_levels in levels.items()
            for level in (*column_levels, None)
        ]
        rows = [(position, *entry) for position, entry in enumerate(entries)]
        sizes = {name: len(column_levels) + 1 for name, column_levels in levels.items()}
        return cls(
            sizes,
            levels,
            create_df_from_rows(
                spark, rows, "position int, column_name string, level string"
            ),
        )

    @classmethod
    def unnamed(cls, spark: SparkSession, sizes: Sequence[int]) -> Vocabulary:
        """Build a vocabulary from column sizes alone. It can be used for model fitting, but not for encoding."""
        return cls(
            {str(i): size for i, size in enumerate(sizes)},
            {},
            cls.of_levels(spark, {}).table,
        )

    @property
    def width(self) -> int:
        return sum(self.sizes.values())

    @cached_property
    def spans(self) -> dict[str, range]:
        """The range of indicator positions for each column; the last position is the null indicator."""
        return _ranges(self.sizes)

    @property
    def wide_columns(self) -> list[str]:
        return [name for name in self.sizes if name not in self.inline]

    @cached_property
    def _wide_levels(self) -> StagedTable:
        wide_levels_df = self.table.where(
            f"level IS NOT NULL AND {_column_name_filter(self.wide_columns)}"
        )
        return stage(wide_levels_df.select("position", "column_name", "level"))

    def leading(self, columns: Sequence[str]) -> Vocabulary:
        """Restrict the vocabulary to a prefix of its columns, preserving their positions."""
        if list(columns) != list(self.sizes)[: len(columns)]:
            raise ValueError(f"the vocabulary does not begin with {', '.join(columns)}")
        sizes = {name: self.sizes[name] for name in columns}
        inline = {name: levels for name, levels in self.inline.items() if name in sizes}
        return Vocabulary(
            sizes, inline, self.table.where(col("position") < sum(sizes.values()))
        )

    def same_as(self, other: Vocabulary) -> bool:
        """Return whether both vocabularies map every position to the same column and level."""
        if self is other:
            return True
        if (
            list(self.sizes.items()) != list(other.sizes.items())
            or self.inline != other.inline
        ):
            return False
        return (
            not self.wide_columns
            or self._wide_levels.table.subtract(other._wide_levels.table).isEmpty()
        )

    def named(self) -> DataFrame:
        """Return the table with a `feature` name of the form `<column>_<level>`, using 'nan' for the null level."""
        return self.table.withColumn(
            "feature", expr("concat(column_name, '_', coalesce(level, 'nan'))")
        )

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add `indicators`, the sorted active one-hot positions for the vocabulary columns present in `df`.

        A null maps to its column's null indicator, and an unseen level produces no indicator.
        """
        position_exprs, temp_cols = [], []
        for name in (name for name in self.sizes if name in df.columns):
            column, span = quoted(name), self.spans[name]
            if name in self.inline:
                indexed_levels = enumerate(self.inline[name], span.start)
                when_clauses = (
                    f"WHEN {column} = {text_literal(level)} THEN {position}"
                    for position, level in indexed_levels
                )
                non_null_branches = " ".join(when_clauses)
            else:
                temp_cols.append(f"_position_{span.start}")
                keyed_df = df.withColumn("_level", expr(column))
                df = (
                    self._positions(name, temp_cols[-1]).attach(keyed_df).drop("_level")
                )
                non_null_branches = f"ELSE {temp_cols[-1]}"
            position_exprs.append(
                f"CASE WHEN {column} IS NULL THEN {span[-1]} {non_null_branches} END"
            )
        indicators = expr(
            f"array_compact(array({', '.join(position_exprs)}))"
            if position_exprs
            else "CAST(array() AS ARRAY<INT>)"
        )
        return df.withColumn("indicators", indicators).drop(*temp_cols)

    def _positions(self, name: str, output_col: str) -> Lookup:
        column_levels_df = self._wide_levels.table.where(_column_name_filter([name]))
        lookup_df = column_levels_df.selectExpr(
            "level AS _level", f"position AS {output_col}"
        )
        return Lookup(
            lookup_df,
            self.sizes[name],
            {"_level": self._wide_levels.variable_bytes["level"]},
            ("_level",),
        )
