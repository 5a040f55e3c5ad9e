"""Seeded, partition-independent uniform draws from row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def unit_hash(seed, *keys) -> Column:
    """Uniform value in [0, 1) from the MD5 digest of the text ``seed:key1:key2...``.

    The first 8 hex digits of the digest are read as an unsigned 32-bit integer and
    divided by 2^32. The draw depends only on the seed and the key values, so a split
    or sample built from it does not change with partitioning, order or retries, and
    the same value can be computed in any SQL engine that has ``md5``.
    """
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string")
                                  for k in keys]
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)
