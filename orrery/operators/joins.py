"""Collecting results that must stay small."""

from __future__ import annotations

from pyspark.sql import DataFrame


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a result that must be small, failing clearly when it is not."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows
