"""Reference SQL (DuckDB dialect) for the exported-file jobs."""

from salewise.schemas import EVENT_FIELDS

_FIELDS = ",\n    ".join(
    f"CASE WHEN json_type(e, '$.{f}') = 'DOUBLE' THEN regexp_replace(e->>'{f}', '\\.0$', '') "
    f"ELSE e->>'{f}' END AS {f}"
    for f in EVENT_FIELDS
)
_PRESENT = " AND ".join(f"json_exists(e, '$.{f}')" for f in EVENT_FIELDS)
_SHORT = " AND ".join(f"coalesce(length(e->>'{f}') <= 255, true)" for f in EVENT_FIELDS)

ELEMENTS_CTE = """
arr AS (
  SELECT path, modified_at, body::JSON AS j FROM sale_files
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
el AS (
  SELECT path, modified_at, CAST(g.i - 1 AS INTEGER) AS position, j->(g.i - 1)::INTEGER AS e
  FROM arr, generate_series(1, CAST(json_array_length(j) AS BIGINT)) AS g(i))"""

JSON_ARRAY_SCAN_SQL = f"""WITH {ELEMENTS_CTE}
SELECT path, position,
  CASE WHEN json_type(e, '$.sale_id') IN ('BIGINT', 'UBIGINT') OR
            (json_type(e, '$.sale_id') = 'VARCHAR' AND regexp_full_match(e->>'sale_id', '[0-9]+'))
       THEN TRY_CAST(e->>'sale_id' AS BIGINT) END AS sale_id,
  {_FIELDS}
FROM el WHERE json_type(e) = 'OBJECT'"""

SALE_FILE_CHECK_SQL = f"""WITH {ELEMENTS_CTE},
per AS (
  SELECT path, CAST(count(*) FILTER (WHERE json_type(e) = 'OBJECT') AS BIGINT) AS objects,
    CAST(count(*) FILTER (WHERE json_type(e) = 'OBJECT' AND {_PRESENT} AND {_SHORT}) AS BIGINT) AS accepted
  FROM el GROUP BY path)
SELECT f.path, a.j IS NOT NULL AS is_array,
  CAST(CASE WHEN a.j IS NOT NULL THEN json_array_length(a.j) END AS BIGINT) AS elements,
  CASE WHEN a.j IS NOT NULL THEN coalesce(per.objects, 0) END AS objects,
  CASE WHEN a.j IS NOT NULL THEN coalesce(per.accepted, 0) END AS accepted,
  CAST(CASE WHEN a.j IS NOT NULL THEN json_array_length(a.j) - coalesce(per.accepted, 0) END AS BIGINT) AS rejected
FROM sale_files f LEFT JOIN arr a USING (path) LEFT JOIN per USING (path)"""
