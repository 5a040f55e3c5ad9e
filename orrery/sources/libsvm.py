"""LIBSVM text lines (``label index:value ...``) parsed into dense labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A whole valid line: a decimal label, then whitespace-separated index:value tokens.
_LINE = rf"^{_NUM}(?:\s+[0-9]+:{_NUM})*$"


def parse_lines(svm_lines: DataFrame) -> DataFrame:
    """Tokenise non-blank, non-comment lines and flag the valid ones.

    A line is valid when the label is a decimal number, every other token is
    ``index:value`` with a decimal integer index of at least 1 and a decimal value,
    and the indices strictly ascend. The token syntax is checked by one regular
    expression over the whole line and the fields are pulled out with
    ``regexp_extract_all``, all in the JVM. Returns ``line_no, skipped, label, idx,
    vals, valid``.
    """
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    skipped = (text == "") | text.startswith("#")
    well_formed = text.rlike(_LINE)
    idx = F.regexp_extract_all(text, F.lit(r"\s([0-9]+):"), 1)
    vals = F.regexp_extract_all(text, F.lit(rf"\s[0-9]+:({_NUM})"), 1)
    parsed = svm_lines.select(
        "line_no", skipped.alias("skipped"), well_formed.alias("_wf"),
        F.when(well_formed, F.regexp_extract(text, rf"^({_NUM})", 1).try_cast("double")).alias("label"),
        F.when(well_formed, F.transform(idx, lambda x: x.try_cast("int"))).alias("idx"),
        F.when(well_formed, F.transform(vals, lambda x: x.try_cast("double"))).alias("vals"))
    idx_c, vals_c = F.col("idx"), F.col("vals")
    ascending = idx_c == F.array_sort(F.array_distinct(idx_c))
    complete = (F.size(F.array_compact(idx_c)) == F.size(idx_c)) & (F.size(F.array_compact(vals_c)) == F.size(vals_c))
    valid = (~F.col("skipped") & F.col("_wf") & F.col("label").isNotNull()
             & F.coalesce(F.array_min(idx_c) >= 1, F.lit(True)) & complete & ascending)
    return parsed.withColumn("valid", valid).drop("_wf")


def split_parsed(svm_lines: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return ``(rows, quarantine, d)``: dense rows of length d (largest valid index) and bad lines."""
    parsed = parse_lines(svm_lines)
    good = parsed.where("valid")
    d = good.select(F.max(F.array_max("idx"))).first()[0] or 0
    # Lambdas below see only their own variables, so the parsed arrays are evaluated once per row.
    dense = F.aggregate(F.arrays_zip(F.col("idx").alias("i"), F.col("vals").alias("v")),
                        F.array_repeat(F.lit(0.0), F.lit(d)),
                        lambda acc, p: F.transform(acc, lambda x, k: F.when(k + 1 == p["i"], p["v"]).otherwise(x)))
    rows = good.select("line_no", "label", dense.alias("features"))
    quarantine = parsed.where(~F.col("skipped") & ~F.col("valid")).select("line_no")
    return rows, quarantine, int(d)
