-- Each employee's accounts in three systems on 2025-12-31, and access left over after leaving.
WITH emp AS (
  SELECT * FROM employment QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), per AS (
  SELECT * FROM person WHERE trim(coalesce(employee_id, '')) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_no) = 1
), accounts AS (
  SELECT e.employee_number, nullif(lower(trim(p.email_address)), '') AS email,
    trim(coalesce(e.termination_date, '')) = '' AND coalesce(upper(trim(e.employee_status_code)), 'A') NOT IN ('T', 'L', 'R') AS active
  FROM emp e LEFT JOIN per p ON p.employee_id = e.employee_id AND trim(e.employee_id) <> ''
), users AS (
  SELECT lower(trim(email)) AS email, NOT coalesce(retired, false) AND coalesce(upper(trim(role)), '') <> 'NO_ACCESS' AS active
  FROM (
    SELECT *, coalesce(nullif(trim(uuid), ''), nullif(trim(id), '')) AS target_id FROM expense_target
  ) WHERE target_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY row_no DESC) = 1
), expense AS (
  SELECT a.employee_number, bool_or(u.active) AS active FROM accounts a JOIN users u ON u.email = a.email GROUP BY 1
), mileage AS (
  SELECT client_employee_id1 AS employee_number, NOT coalesce(
    CASE WHEN regexp_full_match(trim(end_date), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(end_date) AS DATE) END <= DATE '2025-12-31', false) AS active
  FROM driver_target QUALIFY row_number() OVER (PARTITION BY client_employee_id1 ORDER BY row_no DESC) = 1
), pages AS (
  SELECT page_no, body::JSON AS doc FROM landed_pages WHERE endpoint = 'travel/Users' AND status_code = 200 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY fetched_at DESC, row_no DESC) = 1
), positions AS (
  SELECT page_no, doc, unnest(generate_series(0, json_array_length(doc, '$.Resources')::BIGINT - 1)) AS position FROM pages
), records AS (
  SELECT page_no, position, json_extract(doc, '$.Resources[' || position || ']') AS rec FROM positions
), travel AS (
  SELECT rec->>'$.externalId' AS employee_number, coalesce(json_extract(rec, '$.active')::VARCHAR = 'true', false) AS active FROM records
  WHERE rec->>'$.externalId' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rec->>'$.externalId' ORDER BY page_no DESC, position DESC) = 1
), people AS (
  SELECT employee_number, bool_or(active) AS hr_active FROM accounts GROUP BY 1
)
SELECT p.employee_number, hr_active,
  CASE WHEN e.active THEN 'active' WHEN NOT e.active THEN 'inactive' ELSE 'missing' END,
  CASE WHEN m.active THEN 'active' WHEN NOT m.active THEN 'inactive' ELSE 'missing' END,
  CASE WHEN t.active THEN 'active' WHEN NOT t.active THEN 'inactive' ELSE 'missing' END,
  NOT hr_active AND (coalesce(e.active, false) OR coalesce(m.active, false) OR coalesce(t.active, false))
FROM people p
LEFT JOIN expense e ON e.employee_number = p.employee_number
LEFT JOIN mileage m ON m.employee_number = p.employee_number
LEFT JOIN travel t ON t.employee_number = p.employee_number
