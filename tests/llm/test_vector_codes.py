"""Vector codes against plain k-means in whole numbers."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.llm.vector_codes import compress, measure_all, reassign


def plain_codes(rows, parts, size, rounds):
    rows = sorted((i, [math.floor(256 * float(np.float32(x))) for x in v], lab) for i, v, lab in rows)
    width = len(rows[0][1]) // parts
    codes, errors, books = {i: "" for i, _, _ in rows}, {i: 0 for i, _, _ in rows}, []
    for p in range(parts):
        cut = [v[p * width:(p + 1) * width] for _, v, _ in rows]
        book = [list(c) for c in cut[:size]]
        for turn in range(rounds + 1):
            distances = [[sum((a - b) ** 2 for a, b in zip(c, e)) for e in book] for c in cut]
            own = [d.index(min(d)) for d in distances]
            if turn < rounds:
                for e in range(len(book)):
                    members = [c for c, o in zip(cut, own) if o == e]
                    if members:
                        book[e] = [sum(x) // len(members) for x in zip(*members)]
        for (i, _, _), o, d in zip(rows, own, distances):
            codes[i] += f"{o:02x}"
            errors[i] += d[o]
        books += [x for e in book for x in e]
    labels = {}
    for i, _, lab in rows:
        labels[lab] = labels.get(lab, 0) + errors[i]
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    return {i: (codes[i], errors[i], labels[lab], digest) for i, _, lab in rows}


@pytest.mark.parametrize("count, size, rounds, step", [(400, 64, 2, 0.0), (300, 32, 6, 0.0), (200, 16, 3, 0.25),
                                                       (5, 64, 2, 0.0), (1, 64, 1, 0.0), (50, 8, 0, 0.0)])
def test_codes_match_plain_kmeans(spark, count, size, rounds, step):
    draw = np.random.default_rng(count)
    vectors = draw.normal(0, 0.3, (count, 12)) + draw.integers(0, 3, (count, 1))
    if step:  # a coarse grid has many equal distances and repeated vectors
        vectors = np.round(vectors / step) * step
    rows = [(i * 3, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    found = compress(table, F.col("label"), parts=4, size=size, rounds=rounds).collect()
    assert len(found) == count
    assert {r["vec_id"]: tuple(r)[1:] for r in found} == plain_codes(rows, 4, size, rounds)


def test_bounds_spare_measuring_and_lose_nothing():
    draw = np.random.default_rng(1)
    points = np.floor(draw.normal(0, 100, (3, 2000, 4)))
    entries = points[:, :64].copy()
    found = measure_all(points, entries, 16)
    moved_entries = entries + draw.integers(-3, 4, entries.shape)
    moved = np.sqrt(((moved_entries - entries) ** 2).sum(-1)) + 1e-9
    again = reassign(points, moved_entries, moved, found.near, found.bounds)
    exact = measure_all(points, moved_entries, 16)
    assert (again.near[..., 0] == exact.near[..., 0]).all() and (again.error == exact.error).all()
    every = np.sqrt(((points[:, :, None] - moved_entries[:, None]) ** 2).sum(-1))
    for i in range(16):
        np.put_along_axis(every, again.near[..., i:i + 1], np.inf, -1)
        assert (again.bounds[..., i] <= every.min(-1)).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(3, [1.0, 2.0], 1), (1, None, 1), (2, [None, 1.0], 1), (4, [nan, 1.0], 1), (5, [1.0, -inf], 1), (6, [], 1),
            (3, [1.0, 2.0], 1), (None, [-1.0, 2.0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumns(
        {name: F.lit("x") for name in ("id", "error", "code", "near")})
    found = compress(table, F.col("label"), parts=2).collect()
    assert sorted((str(r["vec_id"]), r["error"]) for r in found) == [("3", 0), ("3", 0), ("None", 0)]
    assert compress(table.where("false"), F.col("label")).count() == 0
    with pytest.raises(ValueError):
        compress(table, F.col("label"), parts=3)
