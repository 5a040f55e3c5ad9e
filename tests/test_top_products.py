"""The largest inner products against a comparison of all pairs."""

import numpy as np
import pandas as pd
import pytest

from orrery.operators.top_products import products, search_block, top_products

SCHEMA = "id long, features array<double>"


def table(vectors, start=0):
    return [(start + i, v.tolist()) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("kind, k, block_rows", [("plain", 7, 60), ("ties", 5, 40), ("short", 50, 11), ("one block", 3, 4096)])
def test_equals_scoring_every_pair(spark, kind, k, block_rows):
    draw = np.random.default_rng(k)
    queries, targets = draw.normal(size=(90, 5)), draw.normal(size=(45 if kind == "short" else 400, 5))
    if kind == "ties":  # a coarse grid, zero vectors and repeated vectors
        queries, targets = np.round(queries), np.round(targets)
    found = top_products(spark.createDataFrame(table(queries), SCHEMA).repartition(3),
                         spark.createDataFrame(table(targets, 1000), SCHEMA), k, block_rows, slice_rows=25).collect()
    scores = products(queries, targets)
    expected = {(q, rank + 1, 1000 + int(t), scores[q, t]) for q in range(len(queries))
                for rank, t in enumerate(np.lexsort((np.arange(len(targets)), -scores[q]))[:k])}
    assert len(found) == len(expected)
    assert {(r["query"], r["rank"], r["target"], r["score"]) for r in found} == expected


def test_most_pairs_are_never_scored():
    draw = np.random.default_rng(2)
    targets = draw.normal(size=(20_000, 10)) * draw.lognormal(0, 0.5, (20_000, 1))
    frames = [pd.DataFrame({"id": range(len(v)), "features": v.tolist(), "length": np.linalg.norm(v, axis=1), "least": -np.inf})
              for v in (draw.normal(size=(300, 10)), targets)]
    found, scored = search_block(*frames, 10)
    assert len(found) == 3000 and scored < 0.3 * 300 * len(targets)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, [1.0, 2.0])], SCHEMA)
    assert top_products(none, one, 3).count() == 0
    assert top_products(one, none, 3).count() == 0


def test_tables_of_moderate_size_are_searched_in_one_pass(spark, monkeypatch):
    from orrery.operators import top_products as search
    passes, keep = [], search.reliable_checkpoint
    monkeypatch.setattr(search, "reliable_checkpoint", lambda df: passes.append(df.columns) or keep(df))
    few = spark.createDataFrame([(1, [1.0]), (2, [-1.0])], SCHEMA)
    many = spark.range(140_000).selectExpr("id", "array(cast(id % 70001 AS double)) AS features")
    found = top_products(few, many, 2).orderBy("query", "rank").collect()
    assert [(r["query"], r["target"]) for r in found] == [(1, 70_000), (1, 69_999), (2, 0), (2, 70_001)]
    assert sum("rank" in columns for columns in passes) == 1


def test_slices_too_large_to_score_at_once_lose_no_query(spark):
    many = spark.range(140_000).selectExpr("id", "array(1.0D + id) AS features")
    targets = spark.createDataFrame([(7, [2.0]), (8, [3.0])], SCHEMA)
    found = top_products(many, targets, 1)
    assert found.where("target = 8 AND score = 3 * (1 + query)").select("query").distinct().count() == found.count() == 140_000
