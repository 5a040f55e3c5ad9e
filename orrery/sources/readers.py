"""Readers for delimited text, CSV, LIBSVM files, whole files and comma-joined vector lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, sep: str, fields: T.StructType) -> DataFrame:
    """Headerless text split on ``sep``, keeping the leading fields named and typed by ``fields``.

    Trailing fields beyond the schema are ignored; a field that does not parse as its
    type becomes null instead of failing the job.
    """
    return spark.read.csv(path, sep=sep, schema=fields, header=False, mode="PERMISSIVE", quote="")


def read_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
             infer_schema: bool = False) -> DataFrame:
    """CSV or TSV with a header, as strings or with inferred types."""
    return spark.read.csv(path, sep=sep, header=header, inferSchema=infer_schema)


# What stands for an empty, unquoted field while a quoted file is read; no text holds these control characters.
_ABSENT = "\x01\x02\x01"


def read_quoted(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Headed text whose fields may be quoted, every column as text and no character lost.

    Quoted fields may hold separators, line breaks, backslashes, outer blanks and (doubled) quotes. An empty
    quoted field is an empty text; an empty field without quotes is null. A file is read by one task, because a
    line break may belong to a field, so large tables should come as many files.
    """
    return spark.read.csv(path, sep=sep, header=True, multiLine=True, lineSep="\n", quote='"', escape='"',
                          nullValue=_ABSENT, emptyValue="", ignoreLeadingWhiteSpace=False,
                          ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """``label index:value`` lines as ``(label, features)``; one-based indices become zero-based."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def read_files(spark: SparkSession, glob: str) -> DataFrame:
    """One row per file under ``glob``: path (without the ``file:`` prefix), length and content.

    Zero-length files hold no data and are skipped by the file scan.
    """
    files = spark.read.format("binaryFile").load(glob)
    return files.select(F.regexp_replace("path", r"^file:", "").alias("path"), "modificationTime", "length",
                        "content")


def read_vector_lines(spark: SparkSession, path: str, id_first: bool = True) -> DataFrame:
    """Comma-joined numbers per line as ``(id, vec array<double>)``.

    With ``id_first`` the first field is the stored row id; rows are never numbered
    by their position in the file, which is not stable across partitionings.
    """
    parts = F.split(F.trim(F.col("value")), ",")
    lines = spark.read.text(path).where(F.trim("value") != "")
    if id_first:
        return lines.select(parts[0].try_cast("long").alias("id"),
                            F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda x: x.try_cast("double")).alias("vec"))
    return lines.select(F.transform(parts, lambda x: x.try_cast("double")).alias("vec"))
