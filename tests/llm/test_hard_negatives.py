"""Hard negatives against scoring every vector with every anchor."""

from __future__ import annotations

import numpy as np

from meterwise.llm import hard_negatives


def expected(rows: list[tuple], k: int = 5) -> list[tuple]:
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 1))
    vectors = np.floor(256 * np.array([r[2] for r in rows])).astype(int)
    found = []
    for anchor in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[anchor]
        order = [i for i in np.lexsort((ids, -scores)) if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:k]:
            fits = [i for i in order if labels[i] != labels[anchor] and 80 * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]]
            found += [(ids[anchor], ids[positive], rank, ids[i], scores[positive], scores[i]) for rank, i in enumerate(fits[:k], 1)]
    return sorted(tuple(map(int, row)) for row in found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 16)  # several blocks of anchors
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((12, 70))
    x = np.repeat(centres, 25, axis=0) + 0.5 * draw.standard_normal((300, 70))
    x[40:80] = x[3]  # one vector many times: ties go to the smaller id
    rows = [(i, int(draw.integers(3)), v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [(310, None, x[0].tolist()), (320, 1, None), (330, 1, []), (340, 1, [None] * 70), (350, 1, [float("nan")] * 70),
           (360, 1, [float("inf")] * 70), (None, 1, x[0].tolist()), (370, 1, [1e9] * 70), (381, 1, [0.0] * 70), (390, 1, [1.0, 2.0])]
    table = spark.createDataFrame(rows + [(*r, "clash") for r in odd], "vec_id long, label int, embedding array<double>, score string")
    found = hard_negatives.mine(table.repartition(5), "vec_id % 10 = 0")
    assert sorted(tuple(r) for r in found.collect()) == expected([*rows, (*odd[8], "clash")])
    assert hard_negatives.mine(table.limit(0), "vec_id % 10 = 0").count() == 0


def test_bounds_hold_and_most_vectors_are_left_out(spark):
    draw = np.random.default_rng(5)
    x = np.floor(256 * draw.standard_normal((600, 64)))
    table = spark.createDataFrame([(i, 0, (v / 256).tolist()) for i, v in enumerate(x)], "vec_id long, label int, embedding array<double>")
    index = hard_negatives.index_vectors(table).toArrow()
    codes = hard_negatives.as_matrix(index["code"], "<u8")
    anchors = hard_negatives.Anchors(index.slice(0, 50))
    least, most = anchors.bounds(slice(0, 50), codes, index["aligned"].to_numpy(), index["residual"].to_numpy())
    whole = hard_negatives.as_matrix(index["vector"], "<i4").astype(float)
    scores = whole[:50] @ whole.T
    assert (least <= scores).all() and (scores <= most).all()
    lengths = np.linalg.norm(whole, axis=1)
    assert (most < 0.9 * lengths[:50, None] * lengths).mean() > 0.9
