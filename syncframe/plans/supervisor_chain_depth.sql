-- Depth and top manager of every employee by walking supervisor edges; null on cycles.
WITH RECURSIVE e AS (
  SELECT employee_id, nullif(trim(supervisor_employee_id), '') AS sup FROM supervisor
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_no DESC) = 1
), walk(start, node, depth, path) AS (
  SELECT employee_id, employee_id, 0, [employee_id] FROM e
  UNION ALL
  SELECT w.start, n.sup, w.depth + 1, list_append(w.path, n.sup)
  FROM walk w JOIN e n ON n.employee_id = w.node
  WHERE n.sup IS NOT NULL AND NOT list_contains(w.path, n.sup)
), ends AS (
  SELECT start, arg_max(node, depth) AS node, max(depth) AS depth FROM walk GROUP BY start
)
SELECT x.start AS employee_id,
  CASE WHEN n.sup IS NULL THEN x.depth::INT END AS depth,
  CASE WHEN n.sup IS NULL THEN x.node END AS top_id
FROM ends x LEFT JOIN e n ON n.employee_id = x.node
