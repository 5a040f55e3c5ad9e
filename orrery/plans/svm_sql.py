"""Equivalent SQL (DuckDB dialect), used by the tests, for the LIBSVM jobs in :mod:`orrery.plans.svm`."""

_PARSED = r"""
WITH t AS (
  SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM svm_lines
), k AS (
  SELECT line_no, regexp_split_to_array(s, '\s+') AS toks FROM t WHERE s <> '' AND NOT starts_with(s, '#')
), p AS (
  SELECT line_no, toks[1] AS lt,
         list_transform(toks[2:], lambda x: struct_pack(
            i := CASE WHEN regexp_full_match(x, '[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(split_part(x, ':', 1) AS INTEGER) END,
            v := CASE WHEN regexp_full_match(x, '[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(split_part(x, ':', 2) AS DOUBLE) END)) AS pairs
  FROM k
), v AS (
  SELECT line_no, CAST(lt AS DOUBLE) AS label, pairs FROM p
  WHERE regexp_full_match(lt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND list_bool_and(list_transform(pairs, lambda q: q.i IS NOT NULL AND q.v IS NOT NULL AND q.i >= 1)) IS NOT FALSE
    AND (len(pairs) < 2 OR list_bool_and(list_transform(range(2, len(pairs) + 1), lambda j: pairs[j].i > pairs[j - 1].i)))
), d AS (SELECT max(list_max(list_transform(pairs, lambda q: q.i))) AS d FROM v)
"""

_DENSE = """list_transform(range(1, d.d + 1), lambda j: coalesce(list_extract(
        list_filter(pairs, lambda q: q.i = j), 1).v, 0.0))"""

SVM_INGEST = _PARSED + f"""
SELECT line_no, label, {_DENSE} AS features FROM v, d
"""

SVM_ROW_PROJECTION = _PARSED + f"""
, f AS (SELECT line_no, label, {_DENSE} AS x FROM v, d)
SELECT line_no, label,
       [list_sum(x), list_sum(list_transform(x, lambda e, j: CASE WHEN j % 2 = 1 THEN e ELSE -e END))] AS projection
FROM f
"""
