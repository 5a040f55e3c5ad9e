"""Statistics, cleaning and training steps against NumPy, at sizes and values where shortcuts would show."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.functions import clean_number, strip_quotes_trim
from orrery.operators.stats import chi2_independence, spearman
from orrery.plans.ratings import holdout_per_user
from orrery.sources.tables import SCHEMAS


def test_chi_square_with_more_than_ten_thousand_values(spark):
    df = spark.range(36_000).select((F.col("id") % 12_000).alias("v"), F.col("id").cast("int").alias("k"))
    df = df.select("v", (F.hash("k") % 2 == 0).cast("int").alias("y"))
    table = np.zeros((12_000, 2))
    for r in df.collect():
        table[r["v"], r["y"]] += 1
    expected = table.sum(1, keepdims=True) * table.sum(0) / table.sum()
    got = chi2_independence(df, ["v"], "y").first()
    assert got["dof"] == 11_999 and got["statistic"] == pytest.approx(((table - expected) ** 2 / expected).sum())
    assert 0 < got["p_value"] < 1


def test_spearman_gives_ties_their_average_rank(spark):
    draw = np.random.default_rng(2)
    a = draw.integers(0, 6, 500)
    b = a + draw.integers(0, 9, 500)

    def ranks(x):
        return np.array([(x < v).sum() + ((x == v).sum() + 1) / 2 for v in x])

    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double")
    assert spearman(df, "a", "b") == pytest.approx(np.corrcoef(ranks(a), ranks(b))[0, 1])
    assert spearman(df.withColumn("b", F.lit(1.0)), "a", "b") is None


def test_only_decimal_text_is_a_number(spark):
    texts = {"NaN": 0.0, "Infinity": 0.0, "1d": 0.0, "0x10": 0.0, "?": 0.0, "": 0.0, "\t 2.5\n": 2.5, '"-3"': -3.0,
             "1e-3": 0.001, ".5": 0.5, "7.": 7.0}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", clean_number("t")).collect()} == texts
    assert df.select(strip_quotes_trim(F.lit('\t"news" \n'))).first()[0] == "news"


def test_holdout_without_a_cap(spark):
    import datetime as dt
    at = dt.datetime(2020, 1, 1)
    rows = [(1, i, 3.0, None if i % 2 else at, at + dt.timedelta(days=i)) for i in range(8)]
    tagged = holdout_per_user(spark.createDataFrame(rows, SCHEMAS["ratings"]), 2, 4, 0)
    assert sorted(r["item_id"] for r in tagged.where("role = 'test'").collect()) == [1, 2, 3]
    assert tagged.count() == 8
