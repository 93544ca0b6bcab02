"""Test vocabularies and feature tables on small handwritten datasets."""

import pytest

from tests.support.compare import values
from wattloom.features.encoded import CYCLIC_RECIPE
from wattloom.features.table import FeatureTable, Layout
from wattloom.features.vocabulary import MAX_INLINE_LEVELS
from wattloom.operators.enrich import SideTables
from wattloom.operators.readings import union_train_and_scoring
from wattloom.schemas import DATASETS, LABEL_COL
from wattloom.sources.inputs import read_inputs
from wattloom.sources.staging import create_df_from_rows


def texts(spark, *levels):
    return create_df_from_rows(spark, enumerate(levels), "id int, c string")


def indicators(features: FeatureTable) -> list:
    return values(features.rows.orderBy("id"), "indicators")


def test_levels_sort_lexicographically_and_null_always_has_indicator(spark):
    features = FeatureTable.from_columns(texts(spark, "2", "10", "1", "2"), [], ["c"])
    assert indicators(features) == [[2], [1], [0], [2]]
    assert values(
        features.layout.vocabulary.named().orderBy("position"), "feature"
    ) == ["c_1", "c_10", "c_2", "c_nan"]


@pytest.mark.parametrize("n_levels", [2, MAX_INLINE_LEVELS + 5])
def test_unseen_level_has_no_indicator_and_is_not_encoded_as_null(
    spark, tmp_path, n_levels
):
    layout = FeatureTable.from_columns(
        texts(spark, *(f"{i:03}" for i in range(n_levels))), [], ["c"]
    ).layout
    layout.save(str(tmp_path))
    loaded = Layout.load(spark, str(tmp_path))
    assert loaded.same_as(layout)
    assert indicators(
        FeatureTable.in_layout(texts(spark, "001", "new", None), loaded)
    ) == [[1], [], [n_levels]]

    shifted = FeatureTable.from_columns(
        texts(spark, *(f"{i + 1:03}" for i in range(n_levels))), [], ["c"]
    ).layout
    assert not shifted.same_as(layout)


def test_dense_columns_disambiguate_case_insensitive_name_collisions(spark):
    dense_df = FeatureTable.from_columns(
        texts(spark, "A.b", "a.b", "nan", None), [], ["c"]
    ).dense()
    assert dense_df.columns == ["id", "c_A.b", "c_a.b#1", "c_nan", "c_nan#3"]
    assert values(dense_df.orderBy("id")) == [
        (0, 1, 0, 0, 0),
        (1, 0, 1, 0, 0),
        (2, 0, 0, 1, 0),
        (3, 0, 0, 0, 1),
    ]


def test_rejects_label_as_feature(spark):
    with pytest.raises(ValueError, match="label"):
        FeatureTable.from_columns(spark.range(1).toDF(LABEL_COL), [LABEL_COL])


def test_undeclared_columns_become_features(spark, built):
    tables = read_inputs(spark, built.path, *DATASETS)
    tables["homes"] = tables["homes"].selectExpr(
        "*", "homeid * 2 AS panels", "string(homeid % 2) AS tariff"
    )
    combined_df = union_train_and_scoring(tables["readings"], tables["scoring_rows"])
    features = CYCLIC_RECIPE.from_raw(combined_df, SideTables(tables))
    assert features.layout.numeric[-1] == "panels"
    assert set(
        values(features.dense().where("homeid = 3"), "panels", "tariff_0", "tariff_1")
    ) == {(6, 0, 1)}
