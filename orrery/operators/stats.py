"""Statistics as aggregations: summaries, correlations, density estimates and tests."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, KolmogorovSmirnovTest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def array_summary(df: DataFrame, col: str) -> DataFrame:
    """Per array position: n, mean, sample variance, min, max, L1 and L2 norms, non-zeros.

    Exploding by position and grouping on it keeps the aggregation partial: each
    task sends one small buffer per position to the shuffle.
    """
    x = F.col("v")
    return (df.select(F.posexplode(col).alias("position", "v"))
            .groupBy("position")
            .agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_samp(x).alias("variance"),
                 F.min(x).alias("min"), F.max(x).alias("max"), F.sum(F.abs(x)).alias("norm_l1"),
                 F.sqrt(F.sum(x * x)).alias("norm_l2"), F.count_if(x != 0).alias("nonzeros"))
            .withColumn("position", F.col("position").cast("int")))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of all ordered pairs ``(col_a, col_b, corr)``; null where a column is constant."""
    vec = df.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])).alias("v"))
    m = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
    spread = df.agg(*[(F.max(c) > F.min(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            v = float(m[i][j])
            constant = not spread[f"s{i}"] or not spread[f"s{j}"]
            rows.append((a, b, None if math.isnan(v) or constant else v))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def gaussian_kde(df: DataFrame, col: str, points: list[float], bandwidth: float) -> DataFrame:
    """Gaussian kernel density at each point, as one aggregation with one average per point."""
    x = F.col(col)
    norm = bandwidth * math.sqrt(2 * math.pi)
    aggs = [F.avg(F.exp(-((F.lit(p) - x) ** 2) / (2 * bandwidth ** 2)) / norm).alias(f"d{i}")
            for i, p in enumerate(points)]
    row = df.where(x.isNotNull()).agg(*aggs).first()
    return df.sparkSession.createDataFrame([(float(p), float(row[f"d{i}"])) for i, p in enumerate(points)],
                                           "point double, density double")


def chi2_goodness_of_fit(counts: list[int]) -> tuple[float, int, float]:
    """Pearson statistic, degrees of freedom and p-value against equal expected shares."""
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.stat import Statistics
    res = Statistics.chiSqTest(Vectors.dense([float(c) for c in counts]))
    return float(res.statistic), int(res.degreesOfFreedom), float(res.pValue)


def chi2_independence(df: DataFrame, feature_cols: list[str], label: str) -> DataFrame:
    """Per feature: Pearson chi-square of its distinct values against the label.

    The contingency table is aggregated in Spark, so a feature may have any number of distinct values. Returns
    ``feature, statistic, dof, p_value``; a feature or label with one value has statistic 0 and p-value 1.
    """
    rows = []
    for name in feature_cols:
        cells = df.groupBy(F.col(name).alias("v"), F.col(label).alias("y")).agg(F.count("*").alias("o"))
        by_value = cells.groupBy("v").agg(F.sum("o").alias("nv"))
        by_label = cells.groupBy("y").agg(F.sum("o").alias("ny"))
        n, values = by_value.agg(F.sum("nv"), F.count("*")).first()
        share = cells.join(by_value, cells["v"].eqNullSafe(by_value["v"])).join(
            by_label, cells["y"].eqNullSafe(by_label["y"])).agg(
            F.sum(F.col("o") * F.col("o") / F.col("nv") / F.col("ny"))).first()[0]
        dof = max((values - 1) * (by_label.count() - 1), 0)
        statistic = max(float(n * (share - 1)), 0.0) if dof else 0.0
        rows.append((name, statistic, dof, chi2_p_value(df.sparkSession, statistic, dof)))
    return df.sparkSession.createDataFrame(rows, "feature string, statistic double, dof int, p_value double")


def chi2_p_value(spark, statistic: float, dof: int) -> float:
    """Upper tail of the chi-square law, from the statistics library that Spark itself uses."""
    if not dof:
        return 1.0
    law = spark.sparkContext._jvm.org.apache.commons.math3.distribution.ChiSquaredDistribution(float(dof))
    return 1.0 - law.cumulativeProbability(float(statistic))


def spearman(df: DataFrame, a: str, b: str) -> float | None:
    """Rank correlation of two columns, ties at their average rank; null where a column is constant.

    Works on counts: ranks are computed per distinct value and the correlation over distinct pairs, so no task
    holds all rows of a frequent value.
    """
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b).agg(F.count("*").alias("c"))

    def ranks(col: str, name: str) -> DataFrame:
        counts = running_counts(pairs.groupBy(col).agg(F.sum("c").alias("n")), col, "n")
        return counts.select(col, (F.col("_before") + (F.col("n") + 1) / 2).alias(name))

    ranked = pairs.join(ranks(a, "ra"), a).join(ranks(b, "rb"), b)
    m = ranked.agg(F.sum("c").alias("n"), (F.sum(F.col("c") * F.col("ra")) / F.sum("c")).alias("mean")).first()
    if not m["n"]:
        return None
    x, y, c = F.col("ra") - m["mean"], F.col("rb") - m["mean"], F.col("c")
    s = ranked.agg(F.sum(c * x * y).alias("xy"), F.sum(c * x * x).alias("xx"), F.sum(c * y * y).alias("yy")).first()
    return s["xy"] / math.sqrt(s["xx"] * s["yy"]) if s["xx"] > 0 and s["yy"] > 0 else None


def ks_normal(df: DataFrame, col: str) -> tuple[float, float]:
    """Two-sided one-sample Kolmogorov-Smirnov test against N(0, 1)."""
    res = KolmogorovSmirnovTest.test(df.select(F.col(col).cast("double").alias("z")), "z", "norm", 0.0, 1.0).first()
    return float(res["statistic"]), float(res["pValue"])


def kolmogorov_p_value(n: int, d: float, terms: int = 100) -> float:
    """Asymptotic p-value ``2 Σ_{k≥1} (-1)^(k-1) exp(-2 k² n D²)``, capped to [0, 1].

    For small ``λ = √n·D`` that alternating series converges slowly, so the same
    law is evaluated through its equivalent form
    ``1 - √(2π)/λ · Σ_{k≥1} exp(-(2k-1)² π² / (8 λ²))``.
    """
    if n == 0 or d is None:
        return None
    lam = math.sqrt(n) * d
    if lam < 1.18:
        if lam <= 0:
            return 1.0
        s = sum(math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8 * lam * lam)) for k in range(1, terms + 1))
        return min(1.0, max(0.0, 1.0 - math.sqrt(2 * math.pi) / lam * s))
    s = sum((-1) ** (k - 1) * math.exp(-2.0 * k * k * lam * lam) for k in range(1, terms + 1))
    return min(1.0, max(0.0, 2.0 * s))


def running_counts(counts: DataFrame, key: str, count_col: str, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Add ``_before``, the total count of all smaller keys, to a table of distinct keys and counts.

    Keys are cut into ranges by approximate quantiles; each range computes its
    running sums in parallel and adds the totals of the ranges below it.
    """
    n = counts.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    if buckets == 1:
        b = counts.withColumn("_b", F.lit(0))
    else:
        bounds = counts.select(F.col(key).cast("double").alias("_k")).approxQuantile(
            "_k", [i / buckets for i in range(1, buckets)], 1.0 / (4 * buckets))
        splits = [-math.inf] + sorted(set(bounds)) + [math.inf]
        b = (Bucketizer(splits=splits, inputCol="_k", outputCol="_bd")
             .transform(counts.withColumn("_k", F.col(key).cast("double")))
             .withColumn("_b", F.col("_bd").cast("int")).drop("_k", "_bd"))
    totals = sorted((r["_b"], r["t"]) for r in b.groupBy("_b").agg(F.sum(count_col).alias("t")).collect())
    acc, offs = 0, []
    for bucket, t in totals:
        offs.append((int(bucket), acc))
        acc += int(t)
    offsets = counts.sparkSession.createDataFrame(offs, "_b int, _off long")
    w = Window.partitionBy("_b").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (b.withColumn("_in", F.coalesce(F.sum(count_col).over(w), F.lit(0)))
            .join(F.broadcast(offsets), "_b")
            .withColumn("_before", F.col("_off") + F.col("_in")).drop("_b", "_in", "_off"))


def ks_statistic(df: DataFrame, col: str, cdf) -> tuple[int, float]:
    """``D = max_i max(i/n - F(x_i), F(x_i) - (i-1)/n)`` for a CDF given as a Column function.

    Ties share one F value, so each distinct value contributes its first and last
    position; positions come from running counts over the distinct values.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("c"))
    n = df.count()
    if n == 0:
        return 0, None
    rc = running_counts(counts, col, "c")
    fx = cdf(F.col(col))
    d = rc.agg(F.max(F.greatest((F.col("_before") + F.col("c")) / F.lit(n) - fx,
                                fx - F.col("_before") / F.lit(n)))).first()[0]
    return n, float(d)
