"""Equivalent SQL (DuckDB dialect), used by the tests, for the page jobs in :mod:`orrery.plans.pages`."""

from orrery.sources.pages import PAGE_FEATURES

_CLEAN = ", ".join(
    f"""coalesce(TRY_CAST(trim(replace("{c}", '"', '')) AS DOUBLE), 0.0)""" for c in PAGE_FEATURES)

CLEAN_PAGES = f"""
SELECT urlid, url, trim(replace(alchemy_category, '"', '')) AS alchemy_category,
       [{_CLEAN}] AS features, label
FROM (SELECT DISTINCT ON (urlid) * FROM page_samples)
"""

PAGE_INGEST = CLEAN_PAGES

UNKNOWN_CATEGORY_PAGES = r"""
SELECT DISTINCT urlid, url, label FROM page_samples
WHERE regexp_full_match(replace(alchemy_category, '"', ''), '\s*\?\s*')
"""

PAGE_CATEGORY_FEATURES = f"""
WITH p AS ({CLEAN_PAGES}),
v AS (SELECT list(DISTINCT alchemy_category ORDER BY alchemy_category) AS vocab FROM p)
SELECT urlid, list_concat(list_transform(vocab, lambda c: CASE WHEN c = alchemy_category THEN 1.0 ELSE 0.0 END),
                          features) AS features, label
FROM p, v
"""

_LONG = f"""
WITH p AS ({CLEAN_PAGES}),
l AS (SELECT urlid, label, unnest(features) AS x, generate_subscripts(features, 1) - 1 AS pos FROM p)
"""

PAGE_STANDARDIZE = _LONG + """,
s AS (SELECT pos, avg(x) AS m, stddev_samp(x) AS sd FROM l GROUP BY pos)
SELECT urlid, list(CASE WHEN sd = 0 OR sd IS NULL THEN 0.0 ELSE (x - m) / sd END ORDER BY l.pos) AS scaled, label
FROM l JOIN s USING (pos) GROUP BY urlid, label
"""

_NAMES = ", ".join(f"'{c}'" for c in PAGE_FEATURES)

PAGE_MEASURE_SUMMARY = _LONG + f"""
SELECT CAST(pos AS INTEGER) AS position, [{_NAMES}][pos + 1] AS feature, count(x) AS n, avg(x) AS mean,
       var_samp(x) AS variance, min(x) AS min, max(x) AS max, sum(abs(x)) AS norm_l1,
       sqrt(sum(x * x)) AS norm_l2, count(*) FILTER (WHERE x <> 0) AS nonzeros
FROM l GROUP BY pos
"""

_INDEXED = f"""
WITH p AS ({CLEAN_PAGES}),
c AS (SELECT alchemy_category AS category, count(*) AS category_pages FROM p GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY category_pages DESC, category) - 1 AS INTEGER) AS category_index
      FROM c)
"""

PAGE_CATEGORY_INDEX = _INDEXED + """
SELECT urlid, category, category_index, category_pages
FROM p JOIN r ON p.alchemy_category = r.category
"""

PAGE_CATEGORY_ONE_HOT = _INDEXED + """
SELECT urlid, category_index,
       list_transform(range(0, (SELECT count(*) FROM r) - 1),
                      lambda i: CASE WHEN i = category_index THEN 1.0 ELSE 0.0 END) AS category_vec
FROM p JOIN r ON p.alchemy_category = r.category
"""

CATEGORY_LABEL_CONTINGENCY = f"""
WITH p AS ({CLEAN_PAGES}), l AS (SELECT * FROM p WHERE label IS NOT NULL),
o AS (SELECT alchemy_category AS c, label AS y, count(*) AS n FROM l GROUP BY 1, 2),
rt AS (SELECT alchemy_category AS c, count(*) AS n FROM l GROUP BY 1),
ct AS (SELECT label AS y, count(*) AS n FROM l GROUP BY 1),
g AS (SELECT count(*) AS n FROM l),
cells AS (SELECT rt.c, ct.y, rt.n * ct.n / g.n AS e, coalesce(o.n, 0) AS obs
          FROM rt CROSS JOIN ct CROSS JOIN g LEFT JOIN o ON o.c = rt.c AND o.y = ct.y)
SELECT sum((obs - e) * (obs - e) / e) AS statistic,
       CAST(((SELECT count(*) FROM rt) - 1) * ((SELECT count(*) FROM ct) - 1) AS INTEGER) AS dof,
       (SELECT n FROM g) AS n_pages
FROM cells
"""
