"""XML text extraction with Spark's built-in XPath functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def xml_text(xml) -> Column:
    """All text of the document's root element, concatenated in document order."""
    return F.xpath_string(_c(xml), F.lit("/*"))


def child_texts(xml, child: str) -> Column:
    """Texts of the root's direct children named ``child``, in document order."""
    return F.xpath(_c(xml), F.lit(f"/*/{child}/text()"))


def child_text(xml, child: str) -> Column:
    """Text of the root's first direct child named ``child`` (empty when absent)."""
    return F.xpath_string(_c(xml), F.lit(f"/*/{child}"))


def escape_text(col) -> Column:
    """Escape ``&``, ``<`` and ``>`` so a value can be placed inside an XML element."""
    c = _c(col)
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "&", "&amp;"), "<", "&lt;"), ">", "&gt;")


def element(name: str, value) -> Column:
    """``<name>value</name>`` with the value escaped; an empty element for null."""
    return F.concat(F.lit(f"<{name}>"), F.coalesce(escape_text(value), F.lit("")), F.lit(f"</{name}>"))


def extract_children(df, xml_col: str, children: list[str], key: str):
    """Per document: the root text, the first text of each named child, and all child texts."""
    cols = [child_text(xml_col, c).alias(c) for c in children]
    return df.select(key, xml_text(xml_col).alias("text"), *cols,
                     F.xpath(F.col(xml_col), F.lit("/*/*/text()")).alias("children"))
