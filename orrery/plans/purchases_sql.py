"""Equivalent SQL (DuckDB dialect), used by the tests, for the purchase-history jobs in :mod:`orrery.plans.purchases`."""

PURCHASES = """
SELECT o.o_custkey AS custkey, l.l_partkey AS partkey
FROM orders o JOIN lineitem l ON o.o_orderkey = l.l_orderkey
"""

PURCHASE_PAIRS = PURCHASES

COPURCHASE_EDGES = f"""
WITH lc AS (SELECT custkey, partkey, count(*) AS n FROM ({PURCHASES}) GROUP BY 1, 2)
SELECT a.custkey AS cust_a, b.custkey AS cust_b, CAST(sum(a.n * b.n) AS BIGINT) AS weight
FROM lc a JOIN lc b ON a.partkey = b.partkey AND a.custkey <> b.custkey
GROUP BY 1, 2
"""

CUSTOMER_MATRIX_ROWS = f"""
WITH p AS ({PURCHASES}),
idx AS (SELECT custkey, row_number() OVER (ORDER BY custkey) - 1 AS idx
        FROM (SELECT DISTINCT custkey FROM p WHERE custkey IS NOT NULL)),
e AS ({COPURCHASE_EDGES}),
r AS (SELECT e.cust_a, list(ib.idx ORDER BY ib.idx) AS cols, list(e.weight ORDER BY ib.idx) AS weights
      FROM e JOIN idx ib ON e.cust_b = ib.custkey GROUP BY e.cust_a)
SELECT CAST(idx.idx AS BIGINT) AS idx, idx.custkey,
       coalesce(r.cols, []::BIGINT[]) AS cols, coalesce(r.weights, []::BIGINT[]) AS weights
FROM idx LEFT JOIN r ON r.cust_a = idx.custkey
"""

SIMILAR_CUSTOMERS = f"""
WITH e AS ({COPURCHASE_EDGES}),
nrm AS (SELECT cust_a, sqrt(sum(weight::DOUBLE * weight)) AS norm FROM e GROUP BY 1),
t AS (SELECT cust_b AS x, weight AS wt FROM e WHERE cust_a = 1),
d AS (SELECT e.cust_a AS c, sum(e.weight::DOUBLE * t.wt) AS dot FROM e JOIN t ON e.cust_b = t.x
      WHERE e.cust_a <> 1 GROUP BY 1),
s AS (SELECT d.c AS custkey, d.dot / (n.norm * (SELECT norm FROM nrm WHERE cust_a = 1)) AS similarity
      FROM d JOIN nrm n ON n.cust_a = d.c)
SELECT CAST(row_number() OVER (ORDER BY similarity DESC, custkey) AS INTEGER) AS rank, custkey, similarity
FROM s WHERE similarity > 0 ORDER BY similarity DESC, custkey LIMIT 10
"""

NEIGHBOUR_PARTS = f"""
WITH top AS ({SIMILAR_CUSTOMERS})
SELECT DISTINCT CAST(1 AS BIGINT) AS "user", p.custkey, p.partkey, top.similarity
FROM ({PURCHASES}) p JOIN top USING (custkey) WHERE p.partkey IS NOT NULL
"""

PART_VECTORS = r"""
WITH pb AS (SELECT *, regexp_replace(p_brand, '^Brand#', '') AS brand_code FROM part),
tv AS (SELECT list(DISTINCT p_type ORDER BY p_type) AS v FROM pb WHERE p_type IS NOT NULL),
bv AS (SELECT list(DISTINCT brand_code ORDER BY brand_code) AS v FROM pb WHERE brand_code IS NOT NULL)
SELECT p_partkey, p_type, brand_code, p_size, p_retailprice,
       list_transform(tv.v, lambda t: CAST(coalesce(t = p_type, false) AS INTEGER)) AS type_flags,
       list_transform(bv.v, lambda b: CAST(coalesce(b = brand_code, false) AS INTEGER)) AS brand_flags
FROM pb, tv, bv
"""

PART_INDICATOR_FEATURES = PART_VECTORS

_COS = """
CASE WHEN list_sum(list_transform(a.vec, lambda x: x * x)) > 0 AND list_sum(list_transform(b.vec, lambda x: x * x)) > 0
     THEN list_dot_product(a.vec, b.vec) / (sqrt(list_sum(list_transform(a.vec, lambda x: x * x)))
                                           * sqrt(list_sum(list_transform(b.vec, lambda x: x * x)))) END
"""

_VEC = f"SELECT p_partkey, list_concat(type_flags, brand_flags)::DOUBLE[] AS vec FROM ({PART_VECTORS})"

SIMILAR_TO_SEED_PARTS = f"""
WITH v AS ({_VEC}),
s AS (SELECT a.p_partkey, avg({_COS}) AS score
      FROM v a JOIN v b ON b.p_partkey IN (1, 2, 3, 4, 5)
      WHERE a.p_partkey NOT IN (1, 2, 3, 4, 5) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, p_partkey) AS INTEGER) AS rank, p_partkey, score
FROM s ORDER BY score DESC NULLS LAST, p_partkey LIMIT 5
"""

HYBRID_PART_RECOMMEND = f"""
WITH p AS ({PURCHASES}),
top AS ({SIMILAR_CUSTOMERS}),
tp AS (SELECT DISTINCT partkey FROM p WHERE custkey = 1),
cand AS (SELECT DISTINCT partkey FROM p JOIN top USING (custkey) WHERE partkey NOT IN (SELECT partkey FROM tp)),
v AS ({_VEC})
SELECT a.p_partkey AS userpart, b.p_partkey AS toppart, {_COS} AS cosine
FROM tp JOIN v a ON a.p_partkey = tp.partkey, cand JOIN v b ON b.p_partkey = cand.partkey
"""

PART_COMPANIONS = f"""
WITH b AS (SELECT DISTINCT * FROM ({PURCHASES}) WHERE custkey IS NOT NULL AND partkey IS NOT NULL),
n AS (SELECT partkey, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.partkey, y.partkey AS companion, count(*) AS n_both
      FROM b x JOIN b y ON x.custkey = y.custkey AND x.partkey <> y.partkey GROUP BY 1, 2),
s AS (SELECT p.*, (n_both * n_both)::DOUBLE / (na.n * nb.n) AS square
      FROM p JOIN n na ON na.partkey = p.partkey JOIN n nb ON nb.partkey = p.companion),
r AS (SELECT *, row_number() OVER (PARTITION BY partkey ORDER BY square DESC, companion) AS rank FROM s)
SELECT r.partkey, CAST(rank AS INTEGER) AS rank, companion, n_both, sqrt(square) AS similarity, p_name AS companion_name
FROM r LEFT JOIN part ON p_partkey = companion WHERE rank <= 10
"""
