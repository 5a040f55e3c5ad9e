"""Text cleaning expressions for raw delimited fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Digits with an optional sign, decimal point and exponent.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_quotes_trim(col) -> Column:
    """Remove every double quote, then surrounding white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(c, '"', ""), r"^\s+|\s+$", "")


def clean_number(col, missing: float = 0.0) -> Column:
    """Parse a raw numeric field: quotes and blanks removed; '?', empty or bad text as ``missing``.

    Only decimal text counts as a number: a cast alone would also take ``NaN``, ``Infinity`` and ``1d``.
    """
    text = strip_quotes_trim(col)
    return F.coalesce(F.when(text.rlike(DECIMAL), text.try_cast("double")), F.lit(float(missing)))
