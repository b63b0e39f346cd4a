"""The leading principal components of a sparse 0/1 matrix, by randomised block iteration.

A block of random vectors over the entities is multiplied by the centred A Aᵀ again and again. After every product, the
block, its residuals and its last step are recombined into the best new block that they span (Knyazev, 2001), which
needs only their inner products. No matrix of items by items is formed, and centring never fills in the zeros.

On a large matrix the cost lies in shuffling the residuals and their sums. These only steer the search, so they travel
in single precision where its rounding is far below the tolerance. The projections are always made in double precision.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.randomness import uniform
from statloom.operators.sparse.matrix import Slabs, SparseIndicators, sum_slabs

SPARE_VECTORS = 7
TOLERANCE = 0.01
MAX_PASSES = 100
# A sum of squares below this share of all ones, or a direction that adds less than this to a basis, is rounding error.
_NEGLIGIBLE = 1e-10
LARGE_ONES = 2**20
# Single precision serves while the block's least eigenvalue may be off by this share of the greatest.
_COARSE = 1e-4


@dataclass(frozen=True)
class SparseComponents:
    """The sample `variances` of the components, largest first, with the entities' projections and their `means`.

    A component that does not exist has variance 0, and all its coordinates and loadings are 0.
    """

    matrix: SparseIndicators
    variances: np.ndarray
    slabs: Slabs
    means: np.ndarray

    def coordinates(self) -> DataFrame:
        """The entities, each with its centred vector's projections on the components as `values`."""
        return self.matrix.per_entity(
            self.slabs, partial(_centre_and_scale, self.means, 1.0)
        )

    def loadings(self) -> DataFrame:
        """The items, each with its entries in the components' axes as `values`."""
        squares = np.where(
            self.variances > 0, self.variances * (self.matrix.n_entities - 1), 1
        )
        return self.matrix.per_item(
            self.slabs, partial(_centre_and_scale, self.means, squares)
        )


def _centre_and_scale(
    means: np.ndarray, divisors: np.ndarray | float, vectors: np.ndarray
) -> np.ndarray:
    return ((vectors[1:].T - means) / divisors + 0.0).T


def _centre_combinations(mix: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Mixes of the stored vectors, less their means. The first stored vector is all ones."""
    return np.column_stack([mix[:, 0] - mix @ products[0] / products[0, 0], mix[:, 1:]])


def _norms(mix: np.ndarray, products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.abs((mix @ products * mix).sum(axis=1, keepdims=True)))


def _rayleigh_ritz(
    basis: np.ndarray, images: np.ndarray, products: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """The largest eigenvalues within the span of a basis, and the combinations of it that have them."""
    lengths, axes = np.linalg.eigh(basis @ products @ basis.T)
    orthonormal = axes[:, lengths > _NEGLIGIBLE] / np.sqrt(
        lengths[lengths > _NEGLIGIBLE]
    )
    within = orthonormal.T @ basis @ products @ images.T @ orthonormal
    values, vectors = np.linalg.eigh((within + within.T) / 2)
    padding = [(0, max(size - len(values), 0)), (0, 0)]
    return np.pad(values[::-1, None][:size], padding), np.pad(
        (orthonormal @ vectors).T[::-1][:size], padding
    )


def _combine_vectors(
    mix: np.ndarray, precision: type, vectors: np.ndarray
) -> np.ndarray:
    return (mix @ vectors).astype(precision, copy=False)


def _stack_basis_and_products(
    kept: np.ndarray, vectors: np.ndarray, multiplied: np.ndarray
) -> np.ndarray:
    return np.vstack([vectors[0], kept @ vectors, multiplied])


def sparse_components(
    matrix: SparseIndicators, count: int, tolerance: float = TOLERANCE, seed: int = 0
) -> SparseComponents:
    """The first `count` components, iterated until each one's residual is below that share of its variance.

    The axes are orthogonal at any tolerance. Variances are then typically right to well within it.
    """
    size, n = count + SPARE_VECTORS, matrix.n_entities
    draws = [
        uniform("name", seed=seed, purpose=f"component {column}") - 0.5
        for column in range(size)
    ]
    slabs = matrix.slabs(
        matrix.entities.select("number", F.array(F.lit(1.0), *draws).alias("values"))
    )
    if not n:
        return SparseComponents(
            matrix, np.zeros(count), slabs.stored(), np.zeros(count)
        )

    def inner_products(stored: int) -> np.ndarray:
        return sum_slabs(slabs, lambda vectors: vectors @ vectors.T).reshape(
            stored, stored
        )

    # Every vector is written as a mix of the stored ones: all ones, then a basis, then the basis multiplied.
    products = inner_products(1 + size)
    least = _NEGLIGIBLE * matrix.n_ones
    fresh = _centre_combinations(np.eye(1 + size)[1:], products) / np.sqrt(n)
    kept = []
    kept_images = []
    precision = np.float64
    for _ in range(MAX_PASSES):
        stored = np.vstack([*kept, fresh, *kept_images])
        slabs = matrix.step(
            slabs,
            partial(_combine_vectors, fresh, precision),
            partial(_stack_basis_and_products, stored),
        )
        products = inner_products(1 + len(stored) + size)
        basis, images = np.split(
            _centre_combinations(np.eye(len(products))[1:], products), 2
        )
        values, best = _rayleigh_ritz(basis, images, products, size)
        block = best @ basis
        residuals = best @ images - values * best @ basis
        if (
            _norms(residuals, products) <= tolerance * values + 1e-7 * values[0] + least
        )[:count].all():
            break
        moves = best * (np.arange(len(basis)) >= size)
        moves /= np.maximum(_norms(moves @ basis, products), 1e-4)
        fresh = residuals / np.maximum(
            _norms(residuals, products), 1e-6 * values[0] + least
        )
        kept = [block, moves @ basis]
        kept_images = [best @ images, moves @ images]
        is_coarse = (
            matrix.n_ones > LARGE_ONES
            and tolerance * values[-1, 0] > _COARSE * values[0, 0] + least
        )
        precision = np.float32 if is_coarse else np.float64
    else:
        warnings.warn(
            f"The components had not settled after {MAX_PASSES} passes.", stacklevel=2
        )

    # One more product gives the projections on the unit axes, the same for all entities with the same items.
    scales = np.where(values > least, 1 / np.sqrt(np.maximum(values, least)), 0)[:count]
    slabs = matrix.step(
        slabs,
        (scales * block[:count]).__matmul__,
        lambda old, new: np.vstack([old[0], new]),
    )
    products = inner_products(1 + count)
    squares = (
        _norms(_centre_combinations(np.eye(1 + count)[1:], products), products).ravel()
        ** 2
    )
    return SparseComponents(
        matrix, squares / max(n - 1, 1), slabs.stored(), products[0, 1:] / n
    )
