"""Declared schemas of the raw tables and a reader that applies them."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGE_MEASURES = [
    "avglinksize", "commonlinkratio_1", "commonlinkratio_2", "commonlinkratio_3",
    "commonlinkratio_4", "compression_ratio", "embed_ratio", "framebased", "frameTagRatio",
    "hasDomainLink", "html_ratio", "image_ratio", "is_news", "lengthyLinkDomain",
    "linkwordscore", "news_front_page", "non_markup_alphanum_characters", "numberOfLinks",
    "numwords_in_url", "parametrizedLinkRatio", "spelling_errors_ratio",
]

_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()), T.StructField("rated_at", _TS),
        T.StructField("loaded_at", _TS),
    ]),
    "title_lines": T.StructType([
        T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
    ]),
    "page_samples": T.StructType(
        [T.StructField("url", T.StringType()), T.StructField("urlid", T.LongType()),
         T.StructField("boilerplate", T.StringType()), T.StructField("alchemy_category", T.StringType()),
         T.StructField("alchemy_category_score", T.StringType())]
        + [T.StructField(m, T.StringType()) for m in PAGE_MEASURES]
        + [T.StructField("label", T.IntegerType())]
    ),
    "bike_hours": T.StructType(
        [T.StructField("instant", T.LongType()), T.StructField("station_id", T.LongType()),
         T.StructField("dteday", T.DateType())]
        + [T.StructField(c, T.IntegerType()) for c in
           ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]]
        + [T.StructField(c, T.DoubleType()) for c in ["temp", "atemp", "hum", "windspeed"]]
        + [T.StructField(c, T.IntegerType()) for c in ["casual", "registered", "cnt"]]
        + [T.StructField("loaded_at", _TS)]
    ),
    "flowers": T.StructType(
        [T.StructField("specimen_id", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in
           ["sepal_length", "sepal_width", "petal_length", "petal_width"]]
        + [T.StructField("species", T.StringType())]
    ),
    "face_images": T.StructType([
        T.StructField("path", T.StringType()), T.StructField("modification_time", _TS),
        T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
    ]),
    "svm_lines": T.StructType([
        T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, with the declared schema when there is one.

    Declaring the schema skips inference and pins column types, so a file written
    with a wider type fails loudly instead of changing results.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def catalog_database(spark: SparkSession, base_dir: str, names: list[str]) -> str:
    """The database whose tables show the files of ``base_dir``; missing tables are added to it.

    Each folder has a database of its own, so no other table is ever replaced. The tables are external: they own no
    files.
    """
    database = f"raw_{zlib.crc32(base_dir.rstrip('/').encode()):08x}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        table = f"{database}.{name}"
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=table_path(base_dir, name), source="parquet")
    return database
