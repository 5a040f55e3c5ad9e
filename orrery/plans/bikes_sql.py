"""Equivalent SQL (DuckDB dialect), used by the tests, for the bike jobs in :mod:`orrery.plans.bikes`."""

from orrery.sources.bikes import BIKE_FEATURES

_FEATS = ", ".join(f"CAST({c} AS DOUBLE)" for c in BIKE_FEATURES)
_OK = " AND ".join(f"{c} IS NOT NULL" for c in BIKE_FEATURES + ["cnt"])

BIKE_INGEST = f"""
SELECT instant, station_id, [{_FEATS}] AS features, CAST(cnt AS DOUBLE) AS label
FROM (SELECT DISTINCT ON (instant) * FROM bike_hours) WHERE {_OK}
"""

_HOURS = ", ".join(
    f"CAST(max(CASE WHEN hr = {h} THEN cnt END) AS INTEGER) AS h{h:02d}" for h in range(24))
_NH = " + ".join(f"CASE WHEN h{h:02d} IS NOT NULL THEN 1 ELSE 0 END" for h in range(24))
_HCOLS = ", ".join(f"h{h:02d}" for h in range(24))

STATION_DAY_PROFILE = f"""
WITH cells AS (
  SELECT station_id, dteday, hr, arg_min(cnt, struct_pack(l := loaded_at, i := instant)) AS cnt
  FROM bike_hours GROUP BY 1, 2, 3
), wide AS (SELECT station_id, dteday, {_HOURS} FROM cells GROUP BY 1, 2)
SELECT station_id, dteday, CAST({_NH} AS INTEGER) AS n_hours, {_HCOLS} FROM wide
"""

_COLS = BIKE_FEATURES + ["cnt"]
_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, corr({a}, {b}) AS corr FROM h" for a in _COLS for b in _COLS)

BIKE_CORRELATION_MATRIX = f"""
WITH h AS (SELECT * FROM (SELECT DISTINCT ON (instant) * FROM bike_hours)
           WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _COLS)})
SELECT col_a, col_b, CASE WHEN isnan(corr) THEN NULL ELSE corr END AS corr FROM ({_PAIRS})
"""

STATION_DAILY = """
SELECT station_id, dteday, count(cnt) AS n_hours,
       CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total_cnt,
       CAST(coalesce(sum(CASE WHEN cnt IS NOT NULL THEN casual END), 0) AS BIGINT) AS total_casual,
       CAST(coalesce(sum(CASE WHEN cnt IS NOT NULL THEN registered END), 0) AS BIGINT) AS total_registered
FROM (SELECT DISTINCT ON (instant) * FROM bike_hours) GROUP BY 1, 2
"""
