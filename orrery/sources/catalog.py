"""Pipe-separated catalog lines: ``item id|title (year)|dd-Mon-yyyy|video|url|19 genre flags``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _strip_ws(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_lines(title_lines: DataFrame) -> DataFrame:
    """Split each line into fields and flag the usable ones.

    Trailing carriage returns are removed first. A line is usable when its first
    field, trimmed, is a non-empty run of decimal digits and a second field exists.
    """
    fields = F.split(F.regexp_replace(F.col("line"), r"\r+$", ""), r"\|", -1)
    parsed = title_lines.select("line_no", fields.alias("f"))
    id_text = _strip_ws(F.col("f")[0])
    usable = id_text.rlike(r"^[0-9]+$") & (F.size("f") >= 2)
    return parsed.select("line_no", "f", usable.alias("usable"),
                         F.when(usable, id_text.try_cast("bigint")).alias("item_id"))


def split_catalog(title_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(catalog, quarantine)``.

    The catalog has one row per item id, from its usable line with the largest
    line_no: item_id, title (trimmed, empty as null), release_date and the 19 genre
    flags (null unless the line has all 24 fields). The quarantine lists unusable
    lines with their line_no.
    """
    parsed = parse_lines(title_lines)
    quarantine = parsed.where(~F.col("usable") | F.col("item_id").isNull()).select(
        "line_no", F.array_join("f", "|").alias("line"))
    latest = (parsed.where(F.col("usable") & F.col("item_id").isNotNull())
              .groupBy("item_id").agg(F.max_by("f", "line_no").alias("f")))
    title = F.nullif(_strip_ws(F.col("f")[1]), F.lit(""))
    date_text = _strip_ws(F.get(F.col("f"), 2))
    release = F.to_date(F.try_to_timestamp(date_text, F.lit("dd-MMM-yyyy")))
    genres = F.when(F.size("f") >= 24,
                    F.transform(F.slice("f", 6, 19), lambda x: _strip_ws(x).try_cast("int")))
    catalog = latest.select("item_id", title.alias("title"), release.alias("release_date"),
                            genres.alias("genres"))
    return catalog, quarantine


def titles(title_lines: DataFrame) -> DataFrame:
    """``(item_id, title)`` for every item id with a usable line."""
    return split_catalog(title_lines)[0].select("item_id", "title")
