"""Nearest vectors by the index of cells, against all distances."""

import numpy as np

from feedlab.operators import neighbors
from feedlab.plans import ctr


def test_recall_and_distances(spark):
    """Clustered vectors, a popular one with a third of all rows, and two lengths."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(300, 8))
    data = centres[rng.integers(0, 300, 12_000)] + 0.5 * rng.normal(size=(12_000, 8))
    data[:4000] = data[0]
    asked = np.vstack([centres[:150] + 0.3 * rng.normal(size=(150, 8)), np.tile(data[0], (50, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(20_000 + i, [float(i), 0.0]) for i in range(5)]
    queries = [(i, v.tolist()) for i, v in enumerate(asked)] + [(900, [1.2, 0.0]), (901, [1.0])]
    schema = "id bigint, vector array<double>"
    found = neighbors.nearest_vectors(spark.createDataFrame(queries, schema), spark.createDataFrame(rows, schema)).toPandas()
    hits = 0
    for i, v in enumerate(asked):
        distances = np.sqrt(((data - v) ** 2).sum(axis=1))
        mine = found[found.id == i].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 11)) and mine.distance.is_monotonic_increasing and mine.neighbor.is_unique
        assert np.allclose(distances[mine.neighbor], mine.distance, rtol=0, atol=1e-12)
        hits += (mine.distance <= np.sort(distances)[9]).sum()
    assert hits >= 0.9 * 10 * len(asked)
    assert found[found.id == 900].sort_values("rank").neighbor.tolist() == [20_001, 20_002, 20_000, 20_003, 20_004]
    assert not (found.id == 901).any()


def test_latest_vectors(spark):
    rows = [(1, "2026-03-02", [1.0, 2.0]), (1, "2026-03-02", [1.0, 3.0]), (1, "2026-03-03", None), (1, "2026-03-04", [None, 1.0]),
            (2, "2026-03-01", []), (3, "2026-03-01", [0.0])]
    samples = spark.createDataFrame(rows, "who int, timestamp string, v array<double>")
    assert {r.id: r.vector for r in ctr.latest_vectors(samples, "who", "v").collect()} == {1: [1.0, 3.0], 3: [0.0]}
