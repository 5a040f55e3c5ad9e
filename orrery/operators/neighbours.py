"""Exact nearest neighbours of every row among all other rows, for short vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.session import reliable_checkpoint

PROBES_AT_ONCE = 64


def _distance(a, b, width: int):
    """Written out per position, which compiles to far faster code than functions over arrays."""
    return F.sqrt(sum(((a[n] - b[n]) * (a[n] - b[n]) for n in range(width)), F.lit(0.0)))


def _closest(probes: pd.DataFrame, points: pd.DataFrame, slack: float) -> pd.DataFrame:
    """own, match, distance: the points nearest to each probe, with all that are less than ``slack`` further."""
    found = [pd.DataFrame({"own": [], "match": [], "distance": []})]
    if len(probes) and len(points):
        own, other = np.stack(probes["own_v"]), np.stack(points["v"])
        itself = pd.Index(points["first"]).get_indexer(probes["own"])
        for start in range(0, len(own), PROBES_AT_ONCE):
            part = slice(start, start + PROBES_AT_ONCE)
            total = np.zeros((len(own[part]), len(other)))
            for n in range(own.shape[1]):
                apart = own[part, n, None] - other[None, :, n]
                total += apart * apart
            here = np.flatnonzero(itself[part] >= 0)
            total[here, itself[part][here]] = np.inf
            distance = np.sqrt(total)
            least = distance.min(axis=1, keepdims=True)
            i, j = np.nonzero((distance <= least + slack) & np.isfinite(distance))
            found.append(pd.DataFrame({"own": probes["own"].to_numpy()[part][i], "match": points["first"].to_numpy()[j],
                                       "distance": distance[i, j]}))
    return pd.concat([f for f in found if len(f)] or found)


def nearest_other(rows: DataFrame, key: str, vector: str, bucket_rows: int = 4000, digits: int = 6,
                  slice_rows: int = 50_000) -> DataFrame:
    """``key, match_<key>, distance``: the nearest other row by Euclidean distance, ties to the smaller key.

    Positions and distances are rounded to ``digits`` decimals, so that rounding errors break no tie. Equal vectors
    match each other at distance 0, so only distinct vectors are compared. Those are cut into buckets along their first
    position. The neighbours next in order give each vector an upper bound of its distance, and only buckets within that
    bound are searched, by as many tasks as there are buckets and slices of vectors. The search is exact: the first
    position alone never differs by more than the distance. A lone row has no match.
    """
    match = f"match_{key}"
    points = reliable_checkpoint(rows.select(
        F.col(key).alias("key"), F.transform(vector, lambda x: F.round(x, digits) + F.lit(0.0)).alias("v")))
    firsts = points.groupBy("v").agg(F.min("key").alias("first"))
    seconds = points.join(firsts, "v").where("key != first").groupBy("v").agg(F.min("key").alias("second"))
    distinct = firsts.join(seconds, "v", "left").withColumn("x", F.col("v")[0])
    distinct = reliable_checkpoint(distinct)
    count, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    buckets = max(2, -(-count // bucket_rows))
    cuts = distinct.approxQuantile("x", [n / buckets for n in range(1, buckets)], 0.1 / buckets) or [0.0]
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    distinct = Bucketizer(splits=splits, inputCol="x", outputCol="bucket").transform(distinct)

    order = Window.partitionBy("bucket").orderBy("x", "first")
    single = distinct.withColumn("before", F.lag("v").over(order)).withColumn("after", F.lead("v").over(order))
    v = F.col("v")
    single = single.withColumn("bound", F.least(_distance(v, F.col("before"), width), _distance(v, F.col("after"), width)))
    single = single.where("second IS NULL").select(
        F.col("first").alias("own"), v.alias("own_v"), "x",
        (F.coalesce("bound", F.lit(float("inf"))) * (1 + 1e-9) + 1e-6).alias("bound"))
    ranges = distinct.groupBy("bucket").agg(F.min("x").alias("low"), F.max("x").alias("high"))
    reach = ranges.agg(F.sort_array(F.collect_list(F.struct("bucket", "low", "high"))).alias("r"))
    probes = single.withColumn("r", reach.scalar()).select("own", "own_v", F.explode(F.filter(
        "r", lambda b: (b["low"] <= F.col("x") + F.col("bound")) & (b["high"] >= F.col("x") - F.col("bound")))["bucket"])
        .alias("bucket"))
    parts = max(1, -(-count // slice_rows))
    probes = probes.withColumn("slice", F.pmod(F.xxhash64("own"), F.lit(parts)).cast("int"))
    targets = distinct.select("first", "v", "bucket", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("slice"))
    kind = rows.schema[key].dataType.simpleString()
    closest = probes.groupBy("bucket", "slice").cogroup(targets.groupBy("bucket", "slice")).applyInPandas(
        lambda left, right: _closest(left, right, 2 * 10.0 ** -digits), f"own {kind}, match {kind}, distance double")
    near = closest.groupBy("own").agg(F.min(F.struct(F.round("distance", digits).alias("distance"), "match")).alias("near"))
    copies = distinct.where("second IS NOT NULL").select("v", "first", "second")
    found = points.join(copies, "v", "left").join(near, F.col("key") == F.col("own"), "left")
    copied = F.when(F.col("key") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return found.select(
        F.col("key").alias(key), F.coalesce(copied, "near.match").alias(match),
        F.when(F.col("first").isNotNull(), F.lit(0.0)).otherwise(F.col("near.distance")).alias("distance"))
