-- Expense and travel cost center labels of every assignment row.
WITH seg AS (
  SELECT trim(gl_segment) AS seg, * FROM org_level WHERE trim(coalesce(gl_segment, '')) <> ''
), ex AS (
  SELECT seg, nullif(trim(code), '') AS c, nullif(trim(description), '') AS d FROM seg
  QUALIFY row_number() OVER (PARTITION BY seg ORDER BY row_no DESC) = 1
), tr AS (
  SELECT seg, nullif(trim(code), '') AS c, coalesce(nullif(trim(long_description), ''), nullif(trim(description), '')) AS d
  FROM seg WHERE level = 1
  QUALIFY row_number() OVER (PARTITION BY seg ORDER BY row_no DESC) = 1
), a AS (
  SELECT row_no, nullif(trim(primary_project_code), '') AS code FROM assignment
)
SELECT a.row_no,
  CASE WHEN a.code IS NULL THEN NULL
       WHEN ex.c IS NOT NULL AND ex.d IS NOT NULL THEN a.code || ' - ' || ex.c || ' - ' || ex.d
       WHEN ex.c IS NOT NULL THEN a.code || ' - ' || ex.c ELSE a.code END,
  CASE WHEN a.code IS NULL THEN NULL
       WHEN tr.c IS NOT NULL AND tr.d IS NOT NULL THEN a.code || ' - ' || tr.c || ' - ' || tr.d
       WHEN tr.c IS NOT NULL THEN a.code || ' - ' || tr.c ELSE a.code END
FROM a LEFT JOIN ex ON ex.seg = a.code LEFT JOIN tr ON tr.seg = a.code
