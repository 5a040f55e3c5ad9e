"""Expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = " \t\n\x0b\f\r"


def remainder(id_col: str, modulus: int) -> Column:
    """CRC-32 of the id's text modulo ``modulus``: a split that any engine can repeat. A null id counts as ''."""
    text = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % modulus


def bounded_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, those with the smallest id hash, so reruns draw the same ones."""
    return df.orderBy(F.xxhash64(id_col), id_col).limit(rows)


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> list[tuple]:
    """(text, label) of the documents that a bounded sample of labels names.

    The sample travels to the documents, so no text is shuffled for the sake of those that were not drawn.
    """
    chosen = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    found = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    return [tuple(r) for r in found.orderBy(F.xxhash64("_id"), "_id").select("_text", "_label").collect()]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")
