import numpy as np
import pandas as pd
import pytest

from statloom.plans.customers import jobs
from tests import brute_force
from tests.support import data_dir, read_pandas, rows, to_pandas

DATA_DIR = data_dir("sf0.01")


def test_customer_segments_and_pca_projection_match_dense_reference(spark, tmp_path):
    outputs = jobs.segment_customers(spark, DATA_DIR, str(tmp_path))
    actual = to_pandas(outputs["segments"], "customer_id")
    orders = read_pandas(DATA_DIR, "orders")
    line_items = read_pandas(DATA_DIR, "lineitem").merge(
        orders, left_on="l_orderkey", right_on="o_orderkey"
    )
    purchases = (
        line_items.groupby(["o_custkey", "l_partkey"])
        .size()
        .clip(upper=1)
        .unstack(fill_value=0)
        .astype(float)
    )
    assert list(actual.customer_id) == list(purchases.index) and list(
        actual.n_items
    ) == list(purchases.sum(axis=1))

    projection = actual[["x", "y"]].values
    centred = (purchases - purchases.mean()).values
    eigenvalues, eigenvectors = (
        array[..., 1:] for array in np.linalg.eigh(centred @ centred.T)
    )
    directions = eigenvectors.T @ projection / np.sqrt(eigenvalues)[:, None]
    assert directions.T @ directions == pytest.approx(np.eye(2), abs=1e-6)
    assert np.square(projection).sum(axis=0) == pytest.approx(
        eigenvalues[:-3:-1], rel=0.005
    )
    assert projection.mean(axis=0) == pytest.approx(0, abs=1e-9)

    for points, segments in (
        (purchases.values, actual.segment),
        (projection, actual.plane_segment),
    ):
        assert list(pd.unique(segments)) == list(range(5))
        assert brute_force.nearest_centroid_accuracy(points, segments.values) >= 0.99
    assert dict(rows(outputs["sizes"])) == actual.segment.value_counts().to_dict()
    top_items = to_pandas(outputs["typical_items"].where("place = 1"), "segment")
    assert top_items.share.values == pytest.approx(
        purchases.groupby(actual.segment.values).mean().max(axis=1).values
    )
