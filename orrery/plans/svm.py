"""LIBSVM jobs over ``svm_lines``: parsing, row projection and k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions import mat_vec
from orrery.sources import libsvm
from orrery.sources.tables import read_table
from orrery.sources.writers import save_table


def load_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int]:
    rows, _, d = libsvm.split_parsed(read_table(spark, base_dir, "svm_lines"))
    return rows, d


def svm_ingest(spark: SparkSession, base_dir: str, table: str = "svm_rows",
               quarantine_table: str = "svm_quarantine") -> DataFrame:
    """Dense labelled rows of the valid lines; malformed lines quarantined by line_no."""
    rows, quarantine, _ = libsvm.split_parsed(read_table(spark, base_dir, "svm_lines"))
    save_table(quarantine, quarantine_table)
    return save_table(rows, table)


def default_projection(d: int, k: int = 2) -> list[list[float]]:
    """d×2 matrix: first column all ones, second alternating 1, -1, ... from the first row."""
    return [[1.0, 1.0 if i % 2 == 0 else -1.0][:k] for i in range(d)]


def svm_row_projection(spark: SparkSession, base_dir: str, w: list[list[float]] | None = None) -> DataFrame:
    """Each row's features times the small matrix ``w`` (d×k), inlined as literals."""
    rows, d = load_rows(spark, base_dir)
    w = w or default_projection(d)
    return rows.select("line_no", "label", mat_vec("features", w).alias("projection"))


def kmeans_fit(spark: SparkSession, base_dir: str, k: int = 10):
    rows, d = load_rows(spark, base_dir)
    data = rows.withColumn("fv", array_to_vector("features")).cache()
    model = KMeans(featuresCol="fv", k=k, seed=1, maxIter=50, predictionCol="cluster").fit(data)
    return model, model.transform(data)


def _distance_to(centres, vec="features", cluster="cluster"):
    lit_centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    c = F.get(lit_centres, F.col(cluster))
    return F.sqrt(F.aggregate(F.zip_with(F.col(vec), c, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, x: acc + x))


def svm_kmeans_assign(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten-cluster Euclidean k-means (seed 1, 50 iterations); each row's cluster and distance."""
    model, scored = kmeans_fit(spark, base_dir, k)
    centres = [c.tolist() for c in model.clusterCenters()]
    return scored.select("line_no", "label", F.col("cluster").cast("int"), _distance_to(centres).alias("distance"))


def svm_kmeans_report(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per non-empty cluster: size, centre (members' mean) and within-cluster squared error."""
    _, scored = kmeans_fit(spark, base_dir, k)
    means = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), Summarizer.mean(F.col("fv")).alias("m"))
    rows = {int(r["cluster"]): (int(r["size"]), r["m"].toArray().tolist()) for r in means.collect()}
    width = len(next(iter(rows.values()))[1])
    centres = [rows.get(i, (0, [0.0] * width))[1] for i in range(max(rows) + 1)]
    d2 = _distance_to(centres) ** 2
    wssse = scored.groupBy("cluster").agg(F.sum(d2).alias("wssse"))
    table = spark.createDataFrame([(c, n, m) for c, (n, m) in rows.items()], "cluster int, size long, centre array<double>")
    return table.join(wssse.withColumn("cluster", F.col("cluster").cast("int")), "cluster")
