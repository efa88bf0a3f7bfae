-- The complete people import: every active, eligible employee with manager, cost center, budget, company, type and pay class.
WITH fetches AS (
  SELECT endpoint, page_no, body::JSON AS doc FROM landed_pages
  WHERE endpoint = 'expense/departments' AND status_code = 200 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY endpoint, page_no ORDER BY fetched_at DESC, row_no DESC) = 1
), pages AS (
  SELECT endpoint, page_no, CASE
      WHEN json_type(doc) = 'ARRAY' THEN doc
      WHEN json_type(doc, '$.Resources') = 'ARRAY' THEN json_extract(doc, '$.Resources')
      WHEN json_type(doc, '$.users') = 'ARRAY' THEN json_extract(doc, '$.users')
      WHEN json_type(doc, '$.vendors') = 'ARRAY' THEN json_extract(doc, '$.vendors')
      WHEN json_type(doc, '$.bills') = 'ARRAY' THEN json_extract(doc, '$.bills')
      WHEN json_type(doc, '$.payments') = 'ARRAY' THEN json_extract(doc, '$.payments')
      WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_extract(doc, '$.items')
      WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data')
      WHEN json_type(doc, '$.content') = 'ARRAY' THEN json_extract(doc, '$.content')
      WHEN json_type(doc, '$.values') = 'ARRAY' THEN json_extract(doc, '$.values')
      WHEN json_type(doc, '$.results') = 'ARRAY' THEN json_extract(doc, '$.results')
      ELSE json_array(doc) END AS recs
  FROM fetches
), positions AS (
  SELECT endpoint, page_no, recs, unnest(generate_series(0, json_array_length(recs)::BIGINT - 1)) AS position FROM pages
), records AS (
  SELECT endpoint, page_no, position, json_extract(recs, '$[' || position || ']') AS rec FROM positions
), deps AS (
  SELECT page_no, position, json_extract_string(rec, '$.name') AS name FROM records WHERE json_extract_string(rec, '$.name') IS NOT NULL
), emp AS (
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
), people AS (
SELECT d.employee_number, d.company_id, d.first_name, d.last_name, d.email AS email_address, 'Member' AS role, coalesce(x.d, x.t, x.bi, x.bn) AS manager
FROM d LEFT JOIN x ON x.employee_number = d.employee_number AND x.company_id = d.company_id
), asg AS (
  SELECT * FROM assignment WHERE trim(employee_number) <> '' AND trim(company_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), jobs AS (
  SELECT e.employee_number, e.company_id,
    coalesce(nullif(trim(e.cost_center), ''), nullif(trim(e.cost_center_code), ''), nullif(trim(a.primary_project_code), '')) AS code,
    nullif(trim(a.primary_project_description), '') AS description,
    coalesce(nullif(trim(e.employee_type_code), ''), nullif(trim(a.employee_type_code), '')) AS employee_type,
    CASE WHEN lower(trim(e.pay_frequency)) IN ('salary', 'salaried', 's') THEN 'Salaried' ELSE 'Hourly' END AS sal
  FROM e LEFT JOIN asg a ON a.employee_number = e.employee_number AND a.company_id = e.company_id
), prefixes AS (
  SELECT DISTINCT code, nullif(regexp_replace(substr(code, 1, 4), '[^0-9]', '', 'g'), '') AS prefix FROM jobs WHERE code IS NOT NULL
), budgets AS (
  SELECT code, arg_min(name, (page_no, position)) AS budget FROM prefixes JOIN deps ON contains(name, prefix) GROUP BY code
)
SELECT people.employee_number, people.company_id, nullif(trim(first_name), ''), nullif(trim(last_name), ''), email_address, role, manager,
  jobs.code || coalesce(' – ' || description, '') AS cost_center, budget, people.company_id AS company, employee_type, sal
FROM people JOIN jobs ON jobs.employee_number = people.employee_number AND jobs.company_id = people.company_id
LEFT JOIN budgets ON budgets.code = jobs.code
