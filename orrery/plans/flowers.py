"""Flower jobs over ``flowers``: ingest, summaries, correlations, tests, sampling, classifiers and PCA."""

from __future__ import annotations


import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions import mat_vec, unit_hash
from orrery.operators import stats as st
from orrery.operators.indexing import global_row_number
from orrery.sources import flowers as fsrc
from orrery.sources.tables import read_table
from orrery.sources.writers import save_table

MEASURES = fsrc.MEASURES
# Sampling fractions per normalised species; any other species uses the default.
SAMPLE_FRACTIONS = {"iris-aurora": 0.6, "iris-nimbus": 0.4}
DEFAULT_FRACTION = 0.5


def load_flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    return fsrc.clean_flowers(read_table(spark, base_dir, "flowers"))


def flower_ingest(spark: SparkSession, base_dir: str, table: str = "clean_flowers") -> DataFrame:
    """Clean flower table, one row per specimen; overwrites ``table``."""
    return save_table(load_flowers(spark, base_dir), table)


def flower_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measure over complete specimens: count, mean, sample variance, extremes, norms, non-zeros."""
    rows = fsrc.complete(load_flowers(spark, base_dir)).select(F.array(*MEASURES).alias("x"))
    names = F.array(*[F.lit(m) for m in MEASURES])
    return st.array_summary(rows, "x").select(
        F.get(names, F.col("position")).alias("measure"), "n", "mean", "variance", "min", "max",
        "norm_l1", "norm_l2", "nonzeros")


def flower_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson and Spearman (average ranks for ties) correlation of sepal length and width."""
    df = load_flowers(spark, base_dir).dropna(subset=["sepal_length", "sepal_width"])
    n = df.count()
    m = st.correlation_matrix(df, ["sepal_length", "sepal_width"])
    pearson = m.where("col_a = 'sepal_length' AND col_b = 'sepal_width'").first()["corr"]
    out = [("pearson", n, pearson), ("spearman", n, st.spearman(df, "sepal_length", "sepal_width"))]
    return spark.createDataFrame(out, "method string, n long, corr double")


def flower_kde(spark: SparkSession, base_dir: str, points=(-1.0, 2.0, 5.0, 6.1), bandwidth: float = 3.0) -> DataFrame:
    """Gaussian kernel density of sepal length at the given points."""
    return st.gaussian_kde(load_flowers(spark, base_dir), "sepal_length", list(points), bandwidth)


def species_goodness_of_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square goodness of fit of specimen counts per species against equal shares."""
    counts = [int(r["n"]) for r in load_flowers(spark, base_dir).where(F.col("species").isNotNull())
              .groupBy("species").agg(F.count(F.lit(1)).alias("n")).collect()]
    stat, dof, p = st.chi2_goodness_of_fit(counts)
    return spark.createDataFrame([(len(counts), sum(counts), stat, dof, p)],
                                 "k int, n long, statistic double, dof int, p_value double")


def flower_feature_chi2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square independence of each measure's distinct values against the species label."""
    df = fsrc.complete(load_flowers(spark, base_dir), with_species=True)
    return st.chi2_independence(df, MEASURES, "label").withColumnRenamed("feature", "measure")


def flower_ks_normal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov test of standardised sepal lengths against N(0, 1)."""
    x = load_flowers(spark, base_dir).where(F.col("sepal_length").isNotNull())
    mom = x.agg(F.count(F.lit(1)).alias("n"), F.avg("sepal_length").alias("m"),
                F.stddev_samp("sepal_length").alias("s")).first()
    z = x.select(((F.col("sepal_length") - F.lit(mom["m"])) / F.lit(mom["s"])).alias("z"))
    d, p = st.ks_normal(z, "z")
    return spark.createDataFrame([(int(mom["n"]), d, p)], "n long, statistic double, p_value double")


def flower_ks_custom_cdf(spark: SparkSession, base_dir: str, cdf=None) -> DataFrame:
    """KS statistic of sepal lengths against ``cdf`` (default the uniform law on [0, 10]).

    Values whose CDF lies outside [0, 1] are rejected and counted, not used.
    """
    cdf = cdf or (lambda c: c / 10.0)
    x = load_flowers(spark, base_dir).where(F.col("sepal_length").isNotNull()).select("sepal_length")
    fx = cdf(F.col("sepal_length"))
    flagged = x.withColumn("_ok", (fx >= 0) & (fx <= 1))
    n_rejected = flagged.where(~F.col("_ok")).count()
    n, d = st.ks_statistic(flagged.where("_ok").drop("_ok"), "sepal_length", cdf)
    p = st.kolmogorov_p_value(n, d) if n else None
    return spark.createDataFrame([(n, n_rejected, d, p)], "n_used long, n_rejected long, statistic double, p_value double")


def _fraction():
    expr = None
    for name, f in SAMPLE_FRACTIONS.items():
        expr = F.when(F.col("species") == name, F.lit(f)) if expr is None else expr.when(F.col("species") == name, F.lit(f))
    return expr.otherwise(F.lit(DEFAULT_FRACTION))


def _sample_columns():
    return ["specimen_id", *MEASURES, "species"]


def stratified_flower_sample(spark: SparkSession, base_dir: str, seed: int = 1) -> DataFrame:
    """Keep each specimen independently with its species' fraction (a seeded per-key draw)."""
    df = load_flowers(spark, base_dir).where(F.col("species").isNotNull())
    return df.where(unit_hash(seed, "specimen_id") < _fraction()).select(*_sample_columns())


def stratified_flower_sample_exact(spark: SparkSession, base_dir: str, seed: int = 1) -> DataFrame:
    """Exactly ``ceil(f × N)`` specimens per species: those with the smallest seeded hash.

    A species can hold a large share of all rows, so the per-stratum rank comes from
    one global order on (species, hash, id) cut into balanced ranges, minus each
    stratum's first position.
    """
    df = load_flowers(spark, base_dir).where(F.col("species").isNotNull()).withColumn(
        "_u", F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("specimen_id").cast("string"))), 1, 8),
                     16, 10).cast("bigint"))
    numbered = global_row_number(df, [F.col("species"), F.col("_u"), F.col("specimen_id")], "_i")
    sizes = numbered.groupBy("species").agg(F.min("_i").alias("_start"), F.count(F.lit(1)).alias("_n"))
    ranked = numbered.join(F.broadcast(sizes), "species")
    keep = (F.col("_i") - F.col("_start")) < F.ceil(_fraction() * F.col("_n"))
    return ranked.where(keep).select(*_sample_columns())


def _split_complete(spark, base_dir, seed, share):
    df = fsrc.complete(load_flowers(spark, base_dir), with_species=True).select(
        "specimen_id", "label", array_to_vector(F.array(*MEASURES)).alias("fv"),
        (unit_hash(seed, "specimen_id") < share).alias("is_train"))
    return df.where("is_train"), df.where("NOT is_train")


def flower_tree_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-class Gini tree (depth 5, 32 bins) on 70% of complete specimens; holdout accuracy."""
    train, test = _split_complete(spark, base_dir, 1, 0.7)
    model = DecisionTreeClassifier(featuresCol="fv", labelCol="label", impurity="gini", maxDepth=5,
                                   maxBins=32, seed=1).fit(train)
    acc = model.transform(test).agg(F.count(F.lit(1)).alias("n_test"),
                                    F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    return acc.select(F.lit(train.count()).cast("long").alias("n_train"), F.col("n_test").cast("long"), "accuracy")


def flower_multinomial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial logistic regression, no penalty, on 60% of complete specimens; holdout accuracy."""
    train, test = _split_complete(spark, base_dir, 11, 0.6)
    model = LogisticRegression(featuresCol="fv", labelCol="label", family="multinomial", regParam=0.0,
                               fitIntercept=True, maxIter=100).fit(train)
    agg = model.transform(test).agg(F.count(F.lit(1)).alias("n_test"),
                                    F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("n_correct"))
    return agg.select(F.lit(train.count()).cast("long").alias("n_train"), F.col("n_test").cast("long"),
                      F.col("n_correct").cast("long"), (F.col("n_correct") / F.col("n_test")).alias("accuracy"),
                      (1 - F.col("n_correct") / F.col("n_test")).alias("error_rate"))


def covariance(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Sample covariance matrix of the columns, from one aggregation of all pairs."""
    aggs = [F.covar_samp(a, b).alias(f"c{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    row = df.agg(*aggs).first()
    d = len(cols)
    c = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            c[i, j] = c[j, i] = row[f"c{i}_{j}"]
    return c


def principal_components(c: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-k eigenpairs of a symmetric matrix, each vector signed so its largest entry is positive."""
    vals, vecs = np.linalg.eigh(c)
    order = np.argsort(vals)[::-1][:k]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        i = int(np.argmax(np.abs(vecs[:, j]) - 1e-12 * np.arange(vecs.shape[0])))
        if vecs[i, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs


def _flower_pca(spark, base_dir, k):
    df = fsrc.complete(load_flowers(spark, base_dir))
    c = covariance(df, MEASURES)
    vals, vecs = principal_components(c, k)
    return df, c, vals, vecs


def flower_pca(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Uncentred projection of each complete specimen on the top-k covariance eigenvectors."""
    df, _, _, vecs = _flower_pca(spark, base_dir, k)
    return df.select("specimen_id", "label", mat_vec(F.array(*MEASURES), vecs.tolist()).alias("pcs"))


def flower_pca_components(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Top-k principal components with eigenvalues and shares of the covariance trace."""
    _, c, vals, vecs = _flower_pca(spark, base_dir, k)
    trace = float(np.trace(c))
    rows = [(j + 1, [float(v) for v in vecs[:, j]], float(vals[j]), float(vals[j]) / trace) for j in range(len(vals))]
    return spark.createDataFrame(rows, "component int, loadings array<double>, eigenvalue double, explained_share double")
