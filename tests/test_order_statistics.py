import math
import statistics

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.operators import order_statistics
from loanloom.operators.order_statistics import lower_medians, medians, values_at_ranks
from tests.support import table


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.floats(), min_size=1, max_size=40))
def test_lower_median_matches_reference_for_arbitrary_doubles(spark, values):
    valid_values = [
        value for value in values if value is not None and not math.isnan(value)
    ]
    expected = {"x": statistics.median_low(valid_values)} if valid_values else {}
    assert lower_medians(table(spark, "x double", *values), ["x"]) == expected


def test_even_count_medians_use_lower_or_mean_of_middle_values(spark):
    df = table(
        spark,
        "x int, `odd.name` double",
        (1, 5.0),
        (2, None),
        (3, -5.0),
        (4, 7.0),
        (None, None),
    )
    assert lower_medians(df, df.columns) == {"x": 2, "odd.name": 5}
    assert medians(df, df.columns) == {"x": 2.5, "odd.name": 5}


def test_adjacent_doubles_with_outliers_are_ranked_in_four_passes(spark, monkeypatch):
    clustered_values = [
        1.0 + step * 2.0**-exponent
        for exponent in (12, 28, 44, 52)
        for step in range(-9, 10)
    ]
    values = [*clustered_values, -1e308, 1e308, 5e-324]
    passes, locate = [], order_statistics._locate
    monkeypatch.setattr(
        order_statistics, "_locate", lambda *args: passes.append(1) or locate(*args)
    )
    ranks = [str(rank) for rank in range(1, len(values) + 1)]
    assert values_at_ranks(table(spark, "x double", *values), ["x"], ranks) == {
        "x": sorted(values)
    }
    assert len(passes) == 4


def test_weighted_deciles_are_exact_on_zero_inflated_data(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.lognormal(10, 2, 4000).round(2), np.zeros(2000)])
    weights = rng.integers(1, 4, len(values))
    df = table(
        spark, "x double, copies bigint", *zip(values.tolist(), weights.tolist())
    ).repartition(5)
    deciles = values_at_ranks(
        df, ["x"], [f"({k} * n + 9) div 10" for k in range(1, 10)], "copies"
    )
    sorted_values = np.sort(np.repeat(values, weights))
    assert deciles["x"] == [
        sorted_values[math.ceil(k * len(sorted_values) / 10) - 1] for k in range(1, 10)
    ]


def test_medians_are_empty_without_rows_or_columns(spark):
    assert medians(table(spark, "x double"), ["x"]) == {}
    assert medians(table(spark, "x double", 1.0), []) == {}
