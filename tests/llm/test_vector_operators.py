"""Vector operators against all pairs, and on odd rows. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import hard_negatives as hard_negatives_module
from quire.llm import vector_dedup
from quire.llm.hard_negatives import hard_negatives
from quire.llm.vector_dedup import near_vectors
from quire.operators import tiles

# ``node`` and ``tile`` are names that operators might use inside.
SCHEMA = "vec_id long, embedding array<double>, label int, node int, tile string"


def table(spark, vectors, labels):
    return spark.createDataFrame([(i, v, n, 1, "t") for i, (v, n) in enumerate(zip(vectors, labels))],
                                 SCHEMA)


def test_tiles_pair_every_row_once(spark):
    rows = spark.range(60).withColumn("g", (F.col("id") >= 50).cast("int"))
    cut = tiles.in_tiles(rows, ["g"], "id", F.col("id") % 2 == 0, most=7).collect()
    sizes, pairs = {}, []
    for r in cut:
        sizes[r["g"], r["tile"]] = sizes.get((r["g"], r["tile"]), 0) + 1
        pairs += [(r["id"], s["id"]) for s in cut
                  if r["asks"] and s["held"] and (r["g"], r["tile"]) == (s["g"], s["tile"])]
    assert sorted(pairs) == [(a, b) for a in range(0, 60, 2) for b in range(60) if (a < 50) == (b < 50)]
    assert len(sizes) > 8 and max(sizes.values()) < 30


@pytest.mark.parametrize("most", [8192, 40])
def test_near_vectors_match_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(vector_dedup, "TILE_VECTORS", most)
    draw = np.random.default_rng(4)
    points = draw.normal(size=(260, 12))
    for i in range(60, 200):  # chains and clusters around earlier vectors
        points[i] = points[i % 25] * draw.uniform(0.5, 2) + draw.normal(size=12) * 0.25
    points[200:215] = points[60]
    vectors = points.tolist()
    odd = [None, [], [0.0] * 12, [1.0, None], [float("nan")] * 12, [float("inf")] * 12,
           vectors[3][:4], vectors[3][:4] + [0.0] * 3, [1e200] * 12, [1e-200] * 12]
    vectors[215:225] = odd
    labels = [None if i % 40 == 39 else int(i % 25 < 18) for i in range(260)]
    whole = np.zeros((260, 12))
    for i, v in enumerate(vectors):
        if labels[i] is not None and v and None not in v and np.isfinite(v).all() and any(v):
            whole[i, :len(v)] = np.array(v) / max(map(abs, v))
    length = np.sqrt((whole ** 2).sum(axis=1))
    cosine = whole @ whole.T / np.maximum(np.outer(length, length), 1e-300)
    linked = (cosine >= 0.93) & (length > 0) & np.equal.outer(labels, labels)
    np.fill_diagonal(linked, False)
    group = np.arange(260)
    for _ in range(260):
        group = np.array([min(group[i], *group[linked[i]]) if linked[i].any() else group[i]
                          for i in range(260)])
    got = {r["vec_id"]: tuple(r)[1:] for r in near_vectors(table(spark, vectors, labels), 0.93).collect()}
    assert got == {i: (linked[i].sum(), group[i], group[i] == i) for i in range(260)}
    assert linked.sum() > 300


def test_vectors_without_partners(spark):
    none = table(spark, [[1.0]], [1]).limit(0)
    assert near_vectors(none, 0.9).collect() == []
    rows = [(None, [1.0, 0.0], 1, 1, ""), (5, [2.0, 0.0], 1, 1, ""), (5, [2.0, 0.0], 1, 1, ""), (7, None, 1, 1, "")]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA), 0.9).collect()
    assert sorted(map(str, map(tuple, got))) == [
        "(5, 2, 5, True)", "(5, 2, 5, True)", "(7, 0, 7, True)", "(None, 2, 5, False)"]


@pytest.mark.parametrize("sizes", [(16384, 2048), (60, 20)])
def test_hard_negatives_match_all_products(spark, monkeypatch, sizes):
    monkeypatch.setattr(hard_negatives_module, "TILE_VECTORS", sizes[0])
    monkeypatch.setattr(hard_negatives_module, "BUCKET_VECTORS", sizes[1])
    draw = np.random.default_rng(8)
    points = draw.normal(size=(240, 6)) * draw.uniform(0.1, 3, size=(240, 1))
    points[100:140] = points[:40] + draw.normal(size=(40, 6)) * 0.1
    points[150:170] = points[5]
    vectors = points.tolist()
    vectors[20:26] = [None, [1.0, None], [float("nan")] * 6, [float("inf")] * 6, [], [0.0] * 6]
    labels = [None if i % 50 == 49 else int(draw.integers(3)) for i in range(240)]
    labels[200] = 9  # a label of its own
    whole = {i: np.floor(256 * np.array(v + [0.0] * (6 - len(v)))).astype(int).tolist()
             for i, v in enumerate(vectors)
             if labels[i] is not None and i not in range(20, 24)}
    want = []
    for a in [i for i in whole if i % 10 == 0]:
        ranked = sorted((-sum(x * y for x, y in zip(whole[a], whole[i])), i) for i in whole if i != a)
        for p, positive in [x for x in ranked if labels[x[1]] == labels[a]][:5]:
            hard = [(n, i) for n, i in ranked if labels[i] != labels[a] and 50 * -p <= 100 * -n <= 95 * -p]
            want += [(a, positive, r + 1, i, -p, -n) for r, (n, i) in enumerate(hard[:3])]
    frame = table(spark, vectors, labels)
    got = hard_negatives(frame.unionByName(frame.limit(30)), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 200
    assert hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_pruning_keeps_all_good_directions():
    draw = np.random.default_rng(2)
    points, anchors = draw.normal(size=(3000, 3)), draw.normal(size=(40, 3))
    least = np.full(40, 5.0)
    cut = 0
    for longest, part, order, lists in hard_negatives_module.buckets(points):
        chosen = hard_negatives_module.candidates(anchors, np.sqrt((anchors ** 2).sum(axis=1)), least,
                                                  longest, order, lists)
        for row, some in enumerate(chosen):
            good = np.flatnonzero(points[part] @ anchors[row] >= 5.0)
            assert some is None or set(good) <= set(some)
            cut += some is not None
    assert cut > 20
