"""Distributed random tables: normal, Poisson and vector columns with per-column seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def random_normal(spark: SparkSession, n: int, mean: float = 0.0, sd: float = 1.0, seed: int = 1,
                  partitions: int | None = None) -> DataFrame:
    """``n`` rows ``(id, value)`` with value ~ N(mean, sd²)."""
    return spark.range(0, n, numPartitions=partitions).select("id", (F.randn(seed) * sd + mean).alias("value"))


def random_poisson(spark: SparkSession, n: int, mean: float, seed: int = 1, partitions: int | None = None) -> DataFrame:
    """``n`` rows ``(id, value)`` of Poisson draws, generated on the executors by MLlib."""
    from pyspark.mllib.random import RandomRDDs
    parts = partitions or spark.sparkContext.defaultParallelism
    rdd = RandomRDDs.poissonRDD(spark.sparkContext, mean, n, parts, seed)
    return rdd.zipWithIndex().map(lambda t: (int(t[1]), float(t[0]))).toDF("id long, value double")


def random_vectors(spark: SparkSession, n: int, d: int, law: str = "uniform", seed: int = 1,
                   mu: float = 0.0, sigma: float = 1.0, partitions: int | None = None) -> DataFrame:
    """``n`` rows ``(id, vec)`` of d values: uniform [0, 1), standard normal or log-normal(mu, sigma)."""
    def draw(j):
        s = seed * 1000003 + j
        if law == "uniform":
            return F.rand(s)
        if law == "normal":
            return F.randn(s)
        if law == "lognormal":
            return F.exp(F.lit(mu) + F.lit(sigma) * F.randn(s))
        raise ValueError(f"unknown law {law!r}")
    return spark.range(0, n, numPartitions=partitions).select("id", F.array(*[draw(j) for j in range(d)]).alias("vec"))
