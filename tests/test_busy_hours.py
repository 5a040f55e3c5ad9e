"""The monthly busy-hour classifier against NumPy, and its restart."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.plans.bikes import FEATURE_RANGES, busy_hour_refresh
from orrery.sources.bikes import BIKE_FEATURES


def in_batch(step, instant):
    return int(hashlib.md5(f"{step}:{instant}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.5


def refreshed(hours):
    hours = hours.drop_duplicates("instant").dropna(subset=[*BIKE_FEATURES, "cnt"])
    w, rows = np.zeros(13), {}
    for month, part in hours.groupby(hours.loaded_at.dt.to_period("M")):
        x = np.column_stack([np.ones(len(part)), part[BIKE_FEATURES].to_numpy(float) / FEATURE_RANGES])
        y = (part.cnt > 50).to_numpy(float)
        loss = np.mean(np.logaddexp(0, x @ w) - y * (x @ w))
        for t in range(1, 11):
            batch = np.array([in_batch(t, i) for i in part.instant])
            if batch.any():
                w = w - ((1 / (1 + np.exp(-x[batch] @ w)) - y[batch])[:, None] * x[batch]).mean(0) / math.sqrt(t)
        rows[month.start_time.date()] = (len(part), loss, w)
    return rows


@pytest.fixture(scope="module")
def some_months(spark, sf001, tmp_path_factory):
    """The records that arrived in the first three months, and folders with those of two and of three months."""
    hours = spark.read.parquet(f"{sf001}/bike_hours.parquet").withColumn("m", F.trunc("loaded_at", "month"))
    months = sorted(r["m"] for r in hours.select("m").distinct().collect())
    folders = {}
    for count in (2, 3):
        folders[count] = str(tmp_path_factory.mktemp("hours"))
        part = hours.where(F.col("m") <= months[count - 1]).drop("m")
        part.write.parquet(f"{folders[count]}/bike_hours.parquet")
    return part.toPandas(), folders


def test_months_match_numpy_also_after_a_restart(spark, some_months, tmp_path):
    hours, folders = some_months
    state = str(tmp_path / "state")
    assert busy_hour_refresh(spark, folders[2], state).count() == 2
    rows = busy_hour_refresh(spark, folders[3], state).collect()
    expected = refreshed(hours)
    assert {r["month"] for r in rows} == set(expected) and len(rows) == 3
    for row in rows:
        count, loss, weights = expected[row["month"]]
        assert row["n_hours"] == count and row["loss_before"] == pytest.approx(loss)
        assert row["weights"] == pytest.approx(weights.tolist())
