"""Equivalent SQL (DuckDB dialect), used by the tests, for the flower jobs in :mod:`orrery.plans.flowers`."""

CLEAN_FLOWERS = r"""
SELECT specimen_id, sepal_length, sepal_width, petal_length, petal_width,
       lower(regexp_replace(species, '^\s+|\s+$', '', 'g')) AS species,
       CASE WHEN species IS NULL THEN NULL
            WHEN lower(regexp_replace(species, '^\s+|\s+$', '', 'g')) = 'iris-aurora' THEN 0.0
            WHEN lower(regexp_replace(species, '^\s+|\s+$', '', 'g')) = 'iris-nimbus' THEN 1.0
            ELSE 2.0 END AS label
FROM (SELECT DISTINCT ON (specimen_id) * FROM flowers)
"""

FLOWER_INGEST = CLEAN_FLOWERS

_COMPLETE = f"""(SELECT * FROM ({CLEAN_FLOWERS}) WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL
  AND petal_length IS NOT NULL AND petal_width IS NOT NULL)"""

FLOWER_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{m}' AS measure, count({m}) AS n, avg({m}) AS mean, var_samp({m}) AS variance, min({m}) AS min,
       max({m}) AS max, sum(abs({m})) AS norm_l1, sqrt(sum({m} * {m})) AS norm_l2,
       count(*) FILTER (WHERE {m} <> 0) AS nonzeros FROM {_COMPLETE}"""
    for m in ["sepal_length", "sepal_width", "petal_length", "petal_width"])

FLOWER_CORRELATIONS = f"""
WITH d AS (SELECT sepal_length AS x, sepal_width AS y FROM ({CLEAN_FLOWERS})
           WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL),
r AS (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
SELECT 'pearson' AS method, (SELECT count(*) FROM d) AS n, (SELECT corr(x, y) FROM d) AS corr
UNION ALL
SELECT 'spearman', (SELECT count(*) FROM d), (SELECT corr(rx, ry) FROM r)
"""

FLOWER_KDE = f"""
WITH x AS (SELECT sepal_length AS x FROM ({CLEAN_FLOWERS}) WHERE sepal_length IS NOT NULL)
SELECT p AS point, avg(exp(-((p - x) * (p - x)) / (2 * 9.0)) / (3.0 * sqrt(2 * pi()))) AS density
FROM x, (VALUES (-1.0), (2.0), (5.0), (6.1)) v(p) GROUP BY p
"""

SPECIES_COUNTS = f"""
SELECT species, count(*) AS n FROM ({CLEAN_FLOWERS}) WHERE species IS NOT NULL GROUP BY 1
"""

_FRACTION = "CASE species WHEN 'iris-aurora' THEN 0.6 WHEN 'iris-nimbus' THEN 0.4 ELSE 0.5 END"
_U = "('0x' || substr(md5('1:' || specimen_id), 1, 8))::UBIGINT"

STRATIFIED_FLOWER_SAMPLE = f"""
SELECT specimen_id, sepal_length, sepal_width, petal_length, petal_width, species
FROM ({CLEAN_FLOWERS}) WHERE species IS NOT NULL AND {_U} / 4294967296.0 < {_FRACTION}
"""

STRATIFIED_FLOWER_SAMPLE_EXACT = f"""
WITH c AS (SELECT * FROM ({CLEAN_FLOWERS}) WHERE species IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY species ORDER BY {_U}, specimen_id) AS rn,
             count(*) OVER (PARTITION BY species) AS n FROM c)
SELECT specimen_id, sepal_length, sepal_width, petal_length, petal_width, species
FROM r WHERE rn <= ceil({_FRACTION} * n)
"""

FLOWER_KS_CUSTOM_CDF = f"""
WITH x AS (SELECT sepal_length AS x FROM ({CLEAN_FLOWERS}) WHERE sepal_length IS NOT NULL),
u AS (SELECT x FROM x WHERE x / 10.0 BETWEEN 0 AND 1),
s AS (SELECT x, row_number() OVER (ORDER BY x) AS i, count(*) OVER () AS n FROM u),
d AS (SELECT max(greatest(i / n - x / 10.0, x / 10.0 - (i - 1) / n)) AS d, max(n) AS n FROM s)
SELECT (SELECT count(*) FROM u) AS n_used, (SELECT count(*) FROM x) - (SELECT count(*) FROM u) AS n_rejected,
       d.d AS statistic,
       least(1.0, greatest(0.0, 2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2.0 * k * k * d.n * d.d * d.d))
                                     FROM range(1, 101) t(k)))) AS p_value
FROM d
"""
