"""Near-duplicate vectors: against comparing every pair."""

import numpy as np
import pytest

from contrail.llm.vector_dedup import passes_needed, similar_vectors


def every_pair(rows, limit=0.93):
    """{key: (links, component)} of distinct usable (key, vector, label) rows."""
    unit = {k: np.array(v, float) / np.linalg.norm(v) for k, v, _ in rows}
    links = {k: {o for o, w, m in rows if o != k and m == label and len(w) == len(v) and unit[k] @ unit[o] >= limit} for k, v, label in rows}
    root = {k: k for k in links}
    while any(min([root[k], *(root[o] for o in links[k])]) < root[k] for k in links):
        root = {k: min([root[k], *(root[o] for o in links[k])]) for k in links}
    return {k: (len(links[k]), root[k]) for k in links}


def found(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as node", "2 as root").repartition(4)
    return sorted((tuple(r) for r in similar_vectors(table, **options).collect()), key=str)


def noisy(centre, noise, count, draw):
    return [(centre + noise * draw.standard_normal(len(centre)) / len(centre) ** 0.5).tolist() for _ in range(count)]


@pytest.mark.parametrize("window", [512, 8])
def test_equals_every_pair(spark, window):
    draw = np.random.default_rng(5)
    vectors = [v.tolist() for v in draw.standard_normal((300, 16))]
    for noise, count in ((0.02, 60), (0.2, 40), (0.3, 25)):                       # tight and loose groups
        centre = draw.standard_normal(16)
        vectors += noisy(centre / np.linalg.norm(centre), noise, count, draw)
    vectors += [vectors[0]] * 30 + [[3 * x for x in vectors[1]]]                   # copies, and a longer one
    chain = [[float(np.cos(a)), float(np.sin(a))] for a in np.arange(0, 6, 0.3)]                # each near the next one only
    rows = [(i * 17 % 1000, v, i % 2) for i, v in enumerate(vectors + chain)]
    got = {k: (n, c) for k, n, c in found(spark, rows, window=window, block=10 if window == 8 else 2048)}
    want = every_pair(rows)
    assert set(got) == set(want)
    caught = sum(n for n, _ in got.values()) / sum(n for n, _ in want.values())
    assert all(got[k][0] <= want[k][0] for k in want)
    assert got == want if window == 512 else caught > 0.95


def test_unusable_rows_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, [1.0, 0.0], None), (4, None, 0), (5, [], 0), (6, [0.0, 0.0], 0), (7, [1.0, None], 0),
            (8, [1.0, nan], 0), (9, [1.0, inf], 0), (None, [1.0, 0.0], 0), (10, [1.0, 0.0, 0.0], 0), (11, [1e300, 1e298], 0), (12, [1.0, 0.0], 1)]
    alone = [(k, 0, k) for k in (3, 4, 5, 6, 7, 8, 9, None, 10, 12)]
    assert found(spark, rows) == sorted(alone + [(1, 2, 1), (2, 2, 1), (11, 2, 1)], key=str)


def test_repeated_rows_are_one_vector(spark):
    rows = [(1, [1.0, 0.0], 0)] * 3 + [(2, [1.0, 0.0], 0)] * 2 + [(3, [0.0, 1.0], 0)]
    assert found(spark, rows) == [(1, 1, 1)] * 3 + [(2, 1, 1)] * 2 + [(3, 0, 3)]


def test_empty_table(spark):
    assert found(spark, []) == []


def test_more_passes_for_more_vectors():
    counts = [passes_needed(n, 0.93) for n in (0, 500, 50_000, 5_000_000)]
    assert counts == sorted(counts) and counts[0] == 2 < counts[-1]
