import numpy as np
import pyarrow as pa
import pytest

from statloom.operators.batches import as_vectors
from statloom.operators.clustering import index as ball_index
from tests.support import rows, to_pandas

RNG = np.random.default_rng(0)
DATASETS = {
    "indicators": np.unique(RNG.random((1500, 30)) < 0.12, axis=0).astype(float),
    "far from zero": RNG.lognormal(size=(1200, 3)) + 1e7,
    "even": RNG.normal(size=(700, 40)),
}


@pytest.mark.parametrize(
    "scale, shift", [(1.0, 0.0), (1e-40, 0.0), (1e40, 0.0), (0.1, 1e9)]
)
@pytest.mark.parametrize("radius", [0.0, 3.0, np.inf])
def test_prefilter_keeps_pairs_exactly_at_radius(monkeypatch, scale, shift, radius):
    monkeypatch.setattr(ball_index, "_PAIRS_PER_SCREEN", 2000)
    monkeypatch.setattr(ball_index, "_PAIRS_PER_CHUNK", 1500)
    grid = np.random.default_rng(0).integers(0, 3, (250, 9)).astype(float)
    grid[0], grid[-1] = 1e6, -1e60
    matrix = grid * scale + shift
    points = pa.record_batch(
        {"id": np.arange(len(matrix)), "vector": as_vectors(matrix)}
    )
    chunks = ball_index._pairs_in_range(
        points[:150], iter([points[:100], points[100:]]), radius * scale
    )
    actual = [
        pair
        for batch, query_idx, neighbour_idx, _ in chunks
        for pair in zip(batch["id"].to_numpy()[query_idx], neighbour_idx)
    ]
    distances = np.sqrt(np.square(matrix[:, None] - matrix[:150]).sum(axis=2))
    assert actual == list(zip(*np.nonzero(distances <= radius * scale)))


def make_clustered_points(dimensions):
    """Generate loose clusters, a long chain and outliers. A third of the rows are near or exact duplicates of each other."""
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(6, dimensions))
    spread = rng.uniform(0.2, 1.3, (300, 1)) / dimensions**0.5
    clusters = centres[rng.integers(0, 6, 300)] + spread * rng.normal(
        size=(300, dimensions)
    )
    chain = centres[0] + np.arange(80)[:, None] * np.eye(dimensions)[0]
    near_duplicates = (
        centres[1]
        + 1e-4 * rng.normal(size=(150, dimensions))[rng.integers(0, 150, 200)]
    )
    return rng.permutation(
        np.vstack(
            [clusters, chain, near_duplicates, 3 * rng.normal(size=(20, dimensions))]
        )
    )


RADII = (0.0, 0.6, 1.0, 1.3)
MIN_POINTS = (1, 3, 8)
DENSITY_CASES = [(32, 12, RADII[1:]), (64, 30, RADII), (64, 1000, RADII[1:])]
