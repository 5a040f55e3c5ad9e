"""Sinks: managed tables, CSV and text files, and relational tables over JDBC."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as table ``name``, replacing what the name showed before, and return the table.

    Each call writes a new folder ``<warehouse>/<name>/run-<id>`` and points the
    table name at it, so readers switch to the new rows at once and no earlier
    files are deleted. Reading the written table back gives downstream steps a
    short lineage that does not recompute the producing job.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    path = f"{root}/{name}/run-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write CSV with a header; one file only on request (it funnels through one task)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", True).csv(path)


def write_text_lines(df: DataFrame, value, path: str, mode: str = "errorifexists") -> None:
    """Write one value per line; arrays are joined with commas."""
    col = F.col(value) if isinstance(value, str) else value
    if isinstance(df.select(col).schema[0].dataType, T.ArrayType):
        col = F.array_join(col.cast("array<string>"), ",")
    df.select(col.cast("string").alias("value")).write.mode(mode).text(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Insert rows into a new relational table; fails if the table already exists."""
    df.write.mode("errorifexists").jdbc(url, table, properties=properties or {})
