"""Near-duplicate vectors and groups against all pairs; the vectors are made up."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from tripcraft.llm.components import components
from tripcraft.llm.similar_vectors import link_vectors


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(k, (centres[k % 12] + rng.normal(size=16) * 0.25).tolist(), k % 2) for k in range(600)]
    rows += [(k, rows[0][1], 0) for k in range(600, 640)]
    rows += [(700, None, 0), (701, [0.0] * 16, 0), (702, [float("nan")] * 16, 0), (703, [None, 1.0], 0), (704, rows[0][1], None), (705, [], 1)]
    group, n = {r[0]: r[0] for r in rows}, {r[0]: 0 for r in rows}
    for (a, x, p), (b, y, q) in combinations(rows[:640], 2):
        if p == q and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
            n[a] += 1
            n[b] += 1
            low, high = sorted((group[a], group[b]))
            if low != high:
                group = {k: low if g == high else g for k, g in group.items()}
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_vectors(vectors).collect()}
    assert found == {k: (n[k], group[k]) for k in n}
    assert link_vectors(vectors.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(0, 60)] + [(100, 101), (103, 101), (5, 5)]
    found = {r["id"]: r["component_id"] for r in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {**{k: 0 for k in range(61)}, 100: 100, 101: 100, 103: 100}
