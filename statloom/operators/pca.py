"""Principal component analysis (PCA) of an array column, computed in one pass by summing per-batch cross products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import finite
from statloom.operators.batches import as_matrix, map_vectors, sum_batches
from statloom.workspace import create_local_df

# Variance ratios and differences between loadings below this tolerance are treated as rounding error.
_EPSILON = 1e-12


def is_complete_vector(vector_col: str, size: int) -> Column:
    """Return true where the array contains exactly `size` elements, all finite."""
    return (F.size(vector_col) == size) & F.forall(
        vector_col, lambda value: finite(value).isNotNull()
    )


@dataclass(frozen=True)
class Components:
    """Sample variances in descending order and unit `axes` as columns, each with its largest loading positive."""

    n: int
    mean: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    def project(self, vector_col: Column | str, k: int) -> Column:
        """Project the centred vector onto the first k components. Zero-variance components yield 0."""
        mean = self.mean
        axes = np.zeros((len(self.mean), k))
        num_components = min(k, np.count_nonzero(self.variances))
        axes[:, :num_components] = self.axes[:, :num_components]
        return map_vectors(vector_col, lambda matrix: (matrix - mean) @ axes + 0.0)


def principal_components(
    df: DataFrame, vector_col: str, weight_col: str | None = None
) -> Components | None:
    """Fit PCA on all rows, with optional frequency weights from `weight_col`. Return None for empty input."""
    vectors_df = df.select(
        F.col(vector_col).alias("x"),
        (F.col(weight_col) if weight_col else F.lit(1)).cast("double").alias("weight"),
    )
    first_row = vectors_df.first()
    if first_row is None:
        return None
    # Shift the origin to one of the data points to keep the sums small when the data is far from zero.
    origin = np.array(first_row.x, dtype=float)

    def compute_cross_products(batch: pa.RecordBatch) -> np.ndarray:
        x = np.column_stack([np.ones(batch.num_rows), as_matrix(batch["x"]) - origin])
        return (x * batch["weight"].to_numpy()[:, None]).T @ x

    sums = sum_batches(vectors_df, compute_cross_products).reshape(len(origin) + 1, -1)
    n, offset = sums[0, 0], sums[0, 1:] / sums[0, 0]
    variances, axes = np.linalg.eigh(
        (sums[1:, 1:] - n * np.outer(offset, offset)) / max(n - 1, 1)
    )
    variances, axes = variances[::-1], axes[:, ::-1]
    max_loading_idx = np.argmax(
        np.abs(axes) >= np.abs(axes).max(axis=0) - _EPSILON, axis=0
    )
    axes = axes * np.sign(axes[max_loading_idx, np.arange(len(max_loading_idx))])
    variances = np.where(variances < _EPSILON * variances.sum(), 0.0, variances)
    return Components(round(n), origin + offset, variances, axes)


def variance_table(spark: SparkSession, components: Components | None) -> DataFrame:
    """Return each component's explained variance, ratio and cumulative ratio. Empty for fewer than two vectors."""
    variances = components.variances.tolist() if components and components.n > 1 else []
    total_var = sum(variances)
    rows = [
        (
            k,
            variance,
            *(
                (variance / total_var, sum(variances[:k]) / total_var)
                if total_var
                else (None, None)
            ),
        )
        for k, variance in enumerate(variances, 1)
    ]
    return create_local_df(
        spark,
        rows,
        "component int, explained_variance double, variance_share double, cum_share double",
    )
