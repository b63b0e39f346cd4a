from datetime import date

import numpy as np
import pytest

from statloom.operators import charts, moments, profile
from tests.support import assert_same_rows, rows


def test_constant_data_has_exactly_zero_stddev(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("0 as g", "0.1d as x")
    assert rows(moments.group_moments(df, ["g"], "x")) == [(0, 1000, 0.1, 0.0)]


def test_pooled_moments_match_direct_aggregation(spark):
    df = spark.range(50).selectExpr(
        "id % 2 as coarse", "if(id < 2, -1, id % 5) as fine", "1e6 + sqrt(id) as x"
    )
    pooled_df = moments.pool_moments(
        moments.group_moments(df, ["coarse", "fine"], "x"), ["coarse"]
    )
    assert_same_rows(pooled_df, moments.group_moments(df, ["coarse"], "x"))


def test_describe_interpolates_quantiles_and_includes_all_null_columns(table):
    df = table("x int, none double", *[(x, None) for x in (1, 2, 3, 4)])
    assert rows(
        profile.describe(df, ["x", "none"]), "column_name", "n", "q25", "q50"
    ) == [
        ("none", 0, None, None),
        ("x", 4, 1.75, 2.5),
    ]


def test_downcasting_preserves_values(table):
    df = table(
        "byte long, short long, long long, none int, small double, large double, few string, many string, day date",
        *[
            (-128, 128, 2**31, None, 0.1, 123456.785, "a", str(i), None)
            for i in range(3)
        ],
    )
    types = profile.narrow_types(df)
    assert list(types.values()) == [
        "tinyint",
        "smallint",
        "bigint",
        "tinyint",
        "float",
        "double",
        "category",
        "string",
    ]
    downcast_df = profile.cast_to_narrow(df, types)
    assert dict(downcast_df.dtypes) == types | {"few": "string", "day": "date"}
    assert rows(downcast_df.drop("small")) == rows(df.drop("small"))


def test_histograms_handle_constant_column_and_automatic_bins(table):
    df = table("flat int, x int", *[(3, x) for x in range(9)])
    assert rows(charts.histograms(df, ["flat"], 2), "bin_low", "bin_high", "n") == [
        (2.5, 3.0, 0),
        (3.0, 3.5, 9),
    ]
    assert rows(charts.histograms(df, ["x"], None), "bin_no", "n") == [
        (0, 3),
        (1, 3),
        (2, 3),
    ]
