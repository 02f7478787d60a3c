from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanloom.ml import encoding
from loanloom.ml.encoding import Encoding, split_features_by_type
from loanloom.ml.split import extend_split, stratified_split
from loanloom.ml.training import with_balanced_weights
from loanloom.operators.ranking import rank_within
from loanloom.plans import model_inputs
from loanloom.runtime import settings
from loanloom.sources.files import Location
from tests.support import LARGE_TABLE_CONF, table, collect_sorted_tuples, values


def customers(spark, count):
    return spark.range(count).selectExpr(
        "id AS sk_id_curr", "int(id % 9 = 0) AS target"
    )


def test_ranks_are_exact_when_groups_span_partitions(spark):
    rows = [
        (group, value * 7 % 101) for group in ("a", "b", None) for value in range(101)
    ]
    with settings(spark, LARGE_TABLE_CONF):
        ranked_rows = rank_within(
            table(spark, "g string, x int", *rows), "g", ["x"]
        ).collect()
    assert len(ranked_rows) == 303
    assert all((row.position, row.group_size) == (row.x, 101) for row in ranked_rows)


def test_stratified_split_has_exact_proportions_per_class(spark, medium_dir):
    split_rows = model_inputs.stratified_split(spark, medium_dir).collect()
    assert len({row.sk_id_curr for row in split_rows}) == len(split_rows) == 1500
    assert all((row.split_name == "test") == (row.fold is None) for row in split_rows)
    for target in (0, 1):
        fold_sizes = Counter(row.fold for row in split_rows if row.target == target)
        assert fold_sizes[None] == round(sum(fold_sizes.values()) / 5)
        assert np.ptp([fold_sizes[0], fold_sizes[1], fold_sizes[2]]) <= 1


def test_split_is_independent_of_row_order_partitioning_and_id_order(spark):
    df = customers(spark, 2000)
    split_rows = collect_sorted_tuples(stratified_split(df))
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            collect_sorted_tuples(stratified_split(df.union(df).orderBy(F.rand(1))))
            == split_rows
        )
    assert (
        abs(
            np.corrcoef(
                [row[0] for row in split_rows], [row[2] == "test" for row in split_rows]
            )[0, 1]
        )
        < 0.07
    )


def test_split_uses_max_label_per_customer(spark):
    df = table(spark, "sk_id_curr bigint, target int", (1, 0), (1, 1))
    assert collect_sorted_tuples(stratified_split(df)) == [(1, 1, "train", 0)]


def test_extend_split_preserves_existing_assignments(spark):
    existing_split_df = stratified_split(customers(spark, 100))
    extended_rows = collect_sorted_tuples(
        extend_split(existing_split_df, customers(spark, 200))
    )
    assert extended_rows[:100] == collect_sorted_tuples(existing_split_df)
    assert Counter(row[2] for row in extended_rows[100:]) == {"test": 20, "train": 80}


def test_null_label_is_weighted_as_separate_class(spark):
    weighted_df = with_balanced_weights(table(spark, "target int", 0, 0, 0, 0, 1, None))
    assert values(weighted_df, "class_weight") == [0.5, 0.5, 0.5, 0.5, 2.0, 2.0]


FEATURES_SCHEMA = """sk_id_curr bigint, target int, x tinyint, same double, void double,
    kind string, none string, on boolean"""


@pytest.fixture(params=["literal", "join"])
def learned(request, spark, monkeypatch):
    if request.param == "join":
        monkeypatch.setattr(encoding, "INLINE_CATEGORIES", 1)
    rows = zip([1, 2, 3, 4, None], ["b", "", "b", "a", None])
    return Encoding.fit(
        table(
            spark,
            FEATURES_SCHEMA,
            *((1, 0, x, 0.1, None, kind, None, True) for x, kind in rows)
        )
    )


def test_features_are_split_into_numeric_and_categorical_by_type(spark):
    assert split_features_by_type(table(spark, FEATURES_SCHEMA)) == (
        ["x", "same", "void"],
        ["kind", "none", "on"],
    )


def test_loaded_encoder_applies_fitted_parameters_to_new_rows(spark, learned, tmp_path):
    learned.save(Location(spark, tmp_path))
    loaded = Encoding.load(spark, Location(spark, tmp_path))
    rows = [
        (1, 0, None, 0.1, 5.0, None, "z", None),
        (2, 0, 4, 1.1, None, "B", None, False),
    ]
    new_df = table(spark, FEATURES_SCHEMA, *rows)
    encoded_df = loaded.transform(new_df).orderBy("sk_id_curr")
    feature_names = {
        int(index): name
        for name, index in loaded.name_values(list(np.arange(7.0)), "place").collect()
    }
    vectors = [row.features.toArray() for row in encoded_df.collect()]
    imputed, unseen = (
        {feature_names[index]: value for index, value in enumerate(vector)}
        for vector in vectors
    )
    zeros = dict.fromkeys(
        ["num__same", "num__void", "num__x", "cat__kind_", "cat__kind_a"], 0
    )
    assert imputed == {**zeros, "cat__kind_b": 1, "cat__on_true": 1}
    assert unseen == pytest.approx(
        {**dict.fromkeys(imputed, 0), "num__same": 1, "num__x": 1.5}
    )
    assert collect_sorted_tuples(encoded_df.drop("features")) == collect_sorted_tuples(
        new_df
    )
    assert collect_sorted_tuples(
        loaded.encode(new_df).select("sk_id_curr", "kind", "none")
    ) == [(1, 2, None), (2, None, None)]
