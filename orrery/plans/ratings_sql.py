"""Equivalent SQL (DuckDB dialect), used by the tests, for the rating jobs whose result SQL can state.

Each constant reads the raw tables as views named after them and returns the same
rows as the job of the same name in :mod:`orrery.plans.ratings`.
"""

VALID_EVENTS = """
SELECT DISTINCT user_id, item_id, rating, rated_at, loaded_at
FROM ratings WHERE rating IN (1, 2, 3, 4, 5)
"""

CATALOG_TITLES = r"""
WITH f AS (
  SELECT line_no, string_split(regexp_replace(line, '\r+$', ''), '|') AS f FROM title_lines
), u AS (
  SELECT line_no, f, CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS BIGINT) AS item_id
  FROM f
  WHERE regexp_full_match(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '[0-9]+') AND len(f) >= 2
)
SELECT item_id, nullif(regexp_replace(arg_max(f, line_no)[2], '^\s+|\s+$', '', 'g'), '') AS title
FROM u GROUP BY item_id
"""

RATINGS_INGEST = f"SELECT * FROM ({VALID_EVENTS})"

CATALOG_INGEST = r"""
WITH f AS (
  SELECT line_no, string_split(regexp_replace(line, '\r+$', ''), '|') AS f FROM title_lines
), u AS (
  SELECT line_no, f, CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS BIGINT) AS item_id
  FROM f
  WHERE regexp_full_match(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '[0-9]+') AND len(f) >= 2
), l AS (SELECT item_id, arg_max(f, line_no) AS f FROM u GROUP BY item_id)
SELECT item_id,
       nullif(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '') AS title,
       CAST(try_strptime(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '%d-%b-%Y') AS DATE) AS release_date,
       CASE WHEN len(f) >= 24 THEN
         list_transform(f[6:24], lambda x: TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS INTEGER))
       END AS genres
FROM l
"""

RATING_PROFILE = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM ({VALID_EVENTS})
"""

RATING_STATS = f"""
WITH v AS ({VALID_EVENTS})
SELECT 'user_id' AS column_name, count(*) AS n, avg(user_id::DOUBLE) AS mean,
       stddev_pop(user_id::DOUBLE) AS stddev_pop, max(user_id)::DOUBLE AS max, min(user_id)::DOUBLE AS min FROM v
UNION ALL
SELECT 'item_id', count(*), avg(item_id::DOUBLE), stddev_pop(item_id::DOUBLE), max(item_id)::DOUBLE,
       min(item_id)::DOUBLE FROM v
UNION ALL
SELECT 'rating', count(*), avg(rating), stddev_pop(rating), max(rating), min(rating) FROM v
"""

ITEM_RATING_STATS = f"""
WITH s AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating
           FROM ({VALID_EVENTS}) GROUP BY item_id)
SELECT s.item_id, s.n_ratings, s.mean_rating, t.title
FROM s LEFT JOIN ({CATALOG_TITLES}) t USING (item_id)
"""

MOST_RATED_ITEMS = f"""
WITH s AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating
           FROM ({VALID_EVENTS}) GROUP BY item_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, item_id) AS INTEGER) AS rank, * FROM s)
SELECT r.rank, r.item_id, r.n_ratings, r.mean_rating, t.title
FROM r LEFT JOIN ({CATALOG_TITLES}) t USING (item_id) WHERE r.rank <= 10
"""

RATING_DENSE_INDEX = """
WITH v AS (SELECT * FROM ratings WHERE rating IN (1, 2, 3, 4, 5))
SELECT 'user' AS kind, user_id AS id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id FROM v)
UNION ALL
SELECT 'item', item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS INTEGER)
FROM (SELECT DISTINCT item_id FROM v)
"""

RATING_SPLIT = f"""
WITH v AS ({VALID_EVENTS}),
h AS (SELECT *, ('0x' || substr(md5('1:' || user_id || ':' || item_id), 1, 8))::UBIGINT / 4294967296.0 AS u
      FROM v)
SELECT user_id, item_id, rating, rated_at, loaded_at,
       CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split
FROM h
"""

RATING_KFOLD = f"""
WITH v AS ({VALID_EVENTS}),
n AS (SELECT *, row_number() OVER (ORDER BY loaded_at, user_id, item_id, rated_at NULLS FIRST, rating) - 1 AS i,
             count(*) OVER () AS cnt FROM v),
b AS (SELECT *, CAST(floor(i * 5 / cnt) AS INTEGER) AS block FROM n)
SELECT CAST(f.fold AS INTEGER) AS fold, CASE WHEN b.block = f.fold - 1 THEN 'test' ELSE 'train' END AS role,
       user_id, item_id, rating, rated_at, loaded_at
FROM b CROSS JOIN range(1, 6) f(fold)
"""

RATING_HOLDOUT_PER_USER = f"""
WITH v AS ({VALID_EVENTS}),
p AS (SELECT *, row_number() OVER (PARTITION BY user_id
                 ORDER BY loaded_at, user_id, item_id, rated_at NULLS FIRST, rating) AS pos FROM v),
runs AS (SELECT * FROM (VALUES ('ua', 1, 10, 100000), ('ub', 11, 20, 100000)) r(run, start, stop, cap)),
c AS (SELECT runs.run, runs.cap, p.*,
             row_number() OVER (PARTITION BY runs.run
                 ORDER BY loaded_at, user_id, item_id, rated_at NULLS FIRST, rating) - 1 AS ci
      FROM p JOIN runs ON p.pos BETWEEN runs.start AND runs.stop)
SELECT runs.run,
       CASE WHEN c.ci IS NOT NULL AND (runs.cap <= 0 OR c.ci < runs.cap) THEN 'test' ELSE 'base' END AS role,
       p.user_id, p.item_id, p.rating, p.rated_at, p.loaded_at
FROM p CROSS JOIN runs
LEFT JOIN c ON c.run = runs.run AND c.user_id = p.user_id AND c.item_id = p.item_id
  AND c.rating = p.rating AND c.loaded_at = p.loaded_at AND c.rated_at IS NOT DISTINCT FROM p.rated_at
"""

RATING_MATRIX_SHAPE = """
WITH e AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating IN (1, 2, 3, 4, 5))
SELECT count(*) AS n_entries, max(user_id) + 1 AS n_rows, max(item_id) + 1 AS n_cols,
       count(DISTINCT user_id) AS n_nonempty_rows, count(DISTINCT item_id) AS n_nonempty_cols
FROM e
"""

CURRENT_MATRIX = """
SELECT user_id, item_id,
       arg_max(rating, struct_pack(h := rated_at IS NOT NULL, r := rated_at, l := loaded_at, v := rating)) AS rating
FROM ratings WHERE rating IN (1, 2, 3, 4, 5)
GROUP BY user_id, item_id
"""

RATING_SPARSE_ROWS = f"""
SELECT user_id, list(item_id ORDER BY item_id) AS items, list(rating ORDER BY item_id) AS "values"
FROM ({CURRENT_MATRIX}) GROUP BY user_id
"""

RATING_BLOCKS = f"""
WITH v AS ({VALID_EVENTS}),
e AS (SELECT user_id, item_id, sum(rating) AS v FROM v GROUP BY user_id, item_id),
u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS ui FROM (SELECT DISTINCT user_id FROM v)),
i AS (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS ii FROM (SELECT DISTINCT item_id FROM v))
SELECT CAST(ui // 1024 AS INTEGER) AS block_row, CAST(ii // 1024 AS INTEGER) AS block_col,
       count(*) AS n_entries, sum(v) AS value_sum
FROM e JOIN u USING (user_id) JOIN i USING (item_id)
GROUP BY 1, 2
"""

ITEM_COOCCURRENCE_GRAM = f"""
WITH c AS ({CURRENT_MATRIX})
SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.rating * b.rating) AS value
FROM c a JOIN c b USING (user_id) GROUP BY 1, 2
"""

CURRENT_RATINGS_UPSERT = f"""
WITH v AS ({VALID_EVENTS})
SELECT user_id, item_id,
       arg_max(rating, struct_pack(h := rated_at IS NOT NULL, r := rated_at, l := loaded_at, v := rating)) AS rating,
       arg_max(rated_at, struct_pack(h := rated_at IS NOT NULL, r := rated_at, l := loaded_at, v := rating)) AS rated_at,
       count(*) AS n_events, max(loaded_at) AS last_loaded_at
FROM v GROUP BY user_id, item_id
"""

DAILY_ITEM_COUNTS = f"""
SELECT item_id, CAST(rated_at AS DATE) AS day, count(*) AS n_ratings, sum(rating) AS sum_rating,
       sum(rating) / count(*) AS mean_rating
FROM ({VALID_EVENTS}) WHERE rated_at IS NOT NULL GROUP BY 1, 2
"""

USER_RATING_STATS = f"""
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating, min(rated_at) AS first_rated_at,
       max(rated_at) AS last_rated_at
FROM ({VALID_EVENTS}) GROUP BY user_id
"""

USER_GENRE_PROFILE = f"""
WITH g AS (SELECT item_id, unnest(range(19)) AS genre, unnest(genres) AS flag FROM ({CATALOG_INGEST}) WHERE genres IS NOT NULL)
SELECT user_id, CAST(genre AS INTEGER) AS genre, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM ({VALID_EVENTS}) JOIN g USING (item_id) WHERE flag = 1 GROUP BY user_id, genre
"""

RATING_TRANSPOSE = f"""
WITH v AS ({VALID_EVENTS}),
cur AS (SELECT * FROM v QUALIFY row_number() OVER (
          PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, loaded_at DESC, rating DESC) = 1)
SELECT CAST(dense_rank() OVER (ORDER BY item_id) - 1 AS INTEGER) AS row_idx,
       CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS INTEGER) AS col_idx, rating AS value
FROM cur
"""
