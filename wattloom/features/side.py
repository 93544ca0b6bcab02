"""Side-table features, computed once per home or room instead of once per reading."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, sort_array

from wattloom.features.table import FeatureTable, Layout, UnjoinedFeatures
from wattloom.functions.sql_text import double_literal, quoted
from wattloom.operators.columns import cast_and_fill_features
from wattloom.operators.enrich import (
    SideTables,
    attach_dwellings,
    build_dwelling_lookup,
    with_dwelling_key,
)
from wattloom.operators.lookup import Lookup, KeyCountsProvider


@dataclass(frozen=True, eq=False)
class SideFeatures:
    """A side table with precomputed numeric features and `indicators`, plus the defaults for unmatched rows."""

    lookup: Lookup
    defaults: dict[str, float]
    null_indicators: list[int]

    @classmethod
    def of(
        cls,
        lookup: Lookup,
        layout: Layout,
        fill_values: Mapping[str, float] | None = None,
    ) -> SideFeatures:
        """Cast and encode the layout's features present in the table. Missing numbers default to `fill_values`, or 0."""
        columns = set(lookup.table.columns) - set(lookup.keys)
        vocabulary = layout.vocabulary
        defaults = {
            name: (fill_values or {}).get(name, 0.0)
            for name in layout.numeric
            if name in columns
        }
        null_indicators = [
            span[-1] for name, span in vocabulary.spans.items() if name in columns
        ]
        encoded_df = vocabulary.with_indicators(
            cast_and_fill_features(lookup.table, defaults)
        )
        return cls(
            lookup.derive(encoded_df, indicators=16 + 8 * len(null_indicators)),
            defaults,
            null_indicators,
        )

    def packed(self, keep: Sequence[str] = ()) -> Lookup:
        """Return the lookup to join: the join keys, the columns in `keep`, and the features packed into one struct.

        Separate feature columns would make Spark's generated code too large for the JVM to compile, and the
        join several times slower.
        """
        keep = [name for name in self.lookup.table.columns if name in keep]
        fields = ", ".join(map(quoted, (*self.defaults, "indicators")))
        packed_df = self.lookup.table.selectExpr(
            *self.lookup.keys, *keep, f"struct({fields}) AS _side"
        )
        return self.lookup.derive(
            packed_df, _side=40 + 9 * (len(self.defaults) + len(self.null_indicators))
        )

    def attach(
        self,
        rows: DataFrame,
        keep: Sequence[str] = (),
        sizes: KeyCountsProvider | None = None,
    ) -> DataFrame:
        """Join the numeric features and the columns in `keep` onto `rows`, merging with any existing `indicators`."""
        keep, packed = [
            name for name in self.lookup.table.columns if name in keep
        ], self.packed(keep)
        default_exprs = [
            f"{double_literal(value)} AS {quoted(name)}"
            for name, value in self.defaults.items()
        ]
        default_exprs.append(
            f"CAST(array({', '.join(map(str, self.null_indicators))}) AS ARRAY<INT>) AS indicators"
        )
        passthrough_cols = [
            *(quoted(name) for name in rows.columns if name != "indicators"),
            *keep,
        ]
        joined_df = packed.attach(rows, sizes=sizes)
        joined_df = joined_df.selectExpr(
            "*", f"coalesce(_side, struct({', '.join(default_exprs)})) AS _found"
        )
        has_indicators = "indicators" in rows.columns
        indicators_expr = (
            "sort_array(concat(indicators, _found.indicators))"
            if has_indicators
            else "_found.indicators"
        )
        return joined_df.selectExpr(
            *passthrough_cols,
            *(f"_found.{quoted(name)}" for name in self.defaults),
            f"{indicators_expr} AS indicators",
        )


def with_dwelling_features(
    rows: DataFrame, side_tables: SideTables, layout: Layout
) -> DataFrame:
    """Encode the categorical columns of `rows` and add home and room features, which are encoded before the join."""
    return build_dwelling_feature_table(rows, side_tables, layout).rows


def build_dwelling_feature_table(
    rows: DataFrame,
    side_tables: SideTables,
    layout: Layout,
    numeric_cols: Sequence[str] = (),
) -> FeatureTable:
    """Build a feature table as in `with_dwelling_features`, also converting the input's `numeric_cols` to features."""
    side_tables, fill_values = side_tables.of_dwellings(rows), dict.fromkeys(
        numeric_cols, 0.0
    )
    homes, rooms = (
        SideFeatures.of(lookup, layout)
        for lookup in (side_tables.homes, side_tables.rooms)
    )
    encoded_df = layout.vocabulary.with_indicators(rows).withColumnRenamed(
        "indicators", "_own"
    )
    if homes.packed().is_broadcast and rooms.packed().is_broadcast:
        joined_df = rooms.attach(homes.attach(encoded_df))
        unjoined = None
    else:
        dwellings = build_dwelling_lookup(
            rows, lambda keys_df: rooms.attach(homes.attach(keys_df))
        )
        joined_df = attach_dwellings(encoded_df, dwellings)
        unjoined = UnjoinedFeatures(
            cast_and_fill_features(with_dwelling_key(encoded_df), fill_values),
            dwellings,
        )
    joined_df = joined_df.withColumn(
        "indicators", sort_array(concat("_own", "indicators"))
    ).drop("_own")
    return FeatureTable(
        cast_and_fill_features(joined_df, fill_values), layout, unjoined=unjoined
    )
