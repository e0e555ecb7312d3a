import math

import numpy as np

from tradeflow.llm import vector_groups as vg

SCHEMA = "vec_id long, embedding array<float>, label int, node string, cell int"


def _brute(rows, least):
    """All pairs: links of each row and the smallest id in its component."""
    good = [v is not None and len(v) > 0 and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v, label, *_ in rows]
    unit = [np.float32(v).astype(float) if g else None for g, (_, v, *_) in zip(good, rows)]
    near = lambda a, b: float(a @ b) / math.sqrt(float(a @ a) * float(b @ b)) >= least
    root, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if good[i] and good[j] and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and near(unit[i], unit[j]):
                links[i] += 1
                links[j] += 1
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    ids = {}
    for r, (vec_id, *_) in zip(root, rows):
        ids.setdefault(r, []).append(vec_id)
    first = {r: min((i for i in group if i is not None), default=None) for r, group in ids.items()}
    return sorted(((v[0], n, first[r], first[r] is None or v[0] == first[r]) for v, n, r in zip(rows, links, root)), key=str)


def _vectors(seed, count, width=12, spread=0.09):
    """Vectors around a few directions, some of them exact or scaled copies."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(6, width))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    near = base[rng.integers(0, 6, count)] + rng.normal(size=(count, width)) * rng.choice([0.01, spread / 2, spread], (count, 1))
    near[::9] = near[0]
    near[::10] *= 2
    return [(int(i * 7 % 5003), v.astype(np.float32).tolist(), int(rng.integers(0, 2)), "n", 1) for i, v in enumerate(near)]


def test_groups_match_brute_force(spark):
    rows = _vectors(1, 500)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for options in ({}, {"cell_size": 20}, {"cell_size": 40, "tile": 8}, {"cell_size": 5, "most_cells": 30}):
        found = vg.near_duplicates(table, 0.98, **options).collect()
        assert sorted((tuple(r) for r in found), key=str) == _brute(rows, 0.98), options
    assert 10 < len({r.component_id for r in found}) < 400


def test_odd_vectors(spark):
    nan, inf = math.nan, math.inf
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], None), (4, None, 1), (5, [], 1), (6, [0.0, 0.0], 1), (7, [1.0, None], 1),
            (8, [1.0, nan], 1), (9, [inf, 1.0], 1), (10, [1.0, 0.0, 0.0], 1), (11, [1.0, 0.0, 0.0], 1), (12, [-0.0, 3e-30], 2), (13, [0.0, 3e30], 2),
            (None, [5.0, 5.0], 1), (None, [5.0, 5.0], 1), (None, None, 1), (2, [2.0, 0.0], 1), (14, [-1.0, 0.0], 1)]
    rows = [(*r, "n", 1) for r in rows]
    found = vg.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r) for r in found), key=str) == _brute(rows, 0.98)
    assert vg.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cells_gather_what_points_the_same_way():
    rng = np.random.default_rng(5)
    true = np.eye(8)[rng.integers(0, 8, 400)]
    rows = true + rng.normal(size=(400, 8)) * 0.05
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    centres = vg.spherical_kmeans(rows[np.argsort(true.argmax(axis=1) + np.arange(400) // 8 * 10 % 7, kind="stable")], 8)
    assert np.allclose(np.linalg.norm(centres, axis=1), 1)
    assert all(cells[0] == (row @ centres.T).argmax() for cells, row in zip(vg.cells_of(rows, centres, 0.1), rows))
