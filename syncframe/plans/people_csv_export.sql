-- Every active, eligible employee as a people-import row with the supervisor email as manager.
WITH emp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) AS rn FROM employment
  ) WHERE rn = 1
), per AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY row_no) AS rn
    FROM person WHERE trim(coalesce(employee_id, '')) <> ''
  ) WHERE rn = 1
), d AS (
  SELECT e.employee_number, e.company_id, e.row_no AS employment_row,
         nullif(lower(trim(p.email_address)), '') AS email,
         nullif(trim(p.first_name), '') AS first_name,
         nullif(trim(p.last_name), '') AS last_name,
         'MEMBER' AS role,
         nullif(right(regexp_replace(coalesce(CASE WHEN trim(p.work_phone) <> '' THEN p.work_phone END,
                                                 CASE WHEN trim(p.mobile_phone) <> '' THEN p.mobile_phone END),
                                        '[^0-9]', '', 'g'), 10), '') AS phone
  FROM emp e LEFT JOIN per p ON p.employee_id = e.employee_id AND trim(e.employee_id) <> ''
  WHERE (CASE WHEN trim(coalesce(e.termination_date, '')) <> '' THEN 'T'
              WHEN upper(trim(e.employee_status_code)) IN ('A', 'T', 'L', 'R') THEN upper(trim(e.employee_status_code))
              ELSE 'A' END) = 'A'
    AND (upper(trim(e.employee_type_code)) IN ('FTC', 'HRC')
         OR (upper(trim(e.employee_type_code)) = 'PRD'
             AND (e.full_or_part_time IS NULL
                  OR lower(trim(e.full_or_part_time)) IN ('full time', 'fulltime', 'full', 'ft', 'f', ''))))
), e AS (
  SELECT * FROM employment QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), s AS (
  SELECT * FROM supervisor WHERE trim(employee_number) <> '' AND trim(company_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), p AS (
  SELECT employee_id, nullif(lower(trim(email_address)), '') AS email FROM person WHERE trim(employee_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_no) = 1
), m AS (
  SELECT employee_number, company_id, employee_id FROM employment WHERE trim(employee_number) <> '' AND trim(company_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), x AS (
  SELECT e.employee_number, e.company_id,
    lower(coalesce(nullif(trim(e.supervisor_email_address), ''), nullif(trim(e.supervisor.email_address), ''))) AS d,
    nullif(lower(trim(s.supervisor_email)), '') AS t,
    pm.email AS bi, pn.email AS bn
  FROM e
  LEFT JOIN s ON s.employee_number = e.employee_number AND s.company_id = e.company_id
  LEFT JOIN p pm ON pm.employee_id = coalesce(CASE WHEN trim(e.supervisor_employee_id) <> '' THEN e.supervisor_employee_id END,
                                              CASE WHEN trim(e.supervisor.employee_id) <> '' THEN e.supervisor.employee_id END)
  LEFT JOIN m ON m.employee_number = coalesce(CASE WHEN trim(e.supervisor_employee_number) <> '' THEN e.supervisor_employee_number END,
                                              CASE WHEN trim(e.supervisor.employee_number) <> '' THEN e.supervisor.employee_number END)
             AND m.company_id = e.company_id
  LEFT JOIN p pn ON pn.employee_id = m.employee_id
)
SELECT d.employee_number, d.company_id, d.first_name, d.last_name, d.email AS email_address, 'Member' AS role, coalesce(x.d, x.t, x.bi, x.bn) AS manager
FROM d LEFT JOIN x ON x.employee_number = d.employee_number AND x.company_id = d.company_id
