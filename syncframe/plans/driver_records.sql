-- Mileage driver record of each assigned employee: dashed home phone, alternate phone, HR dates read as written, address.
WITH a AS (
  SELECT * FROM assignment QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), e AS (
  SELECT * FROM employment WHERE trim(employee_number) <> '' AND trim(company_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), p AS (
  SELECT * FROM person WHERE trim(employee_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_no) = 1
), j AS (
  SELECT a.employee_number, a.company_id, e.original_hire_date,
         coalesce(CASE WHEN trim(e.date_of_termination) <> '' THEN e.date_of_termination END,
                  CASE WHEN trim(e.termination_date) <> '' THEN e.termination_date END) AS ended,
         e.employee_status_start_date, e.employee_status_expected_end_date,
         p.home_phone, regexp_replace(p.home_phone, '[^0-9]', '', 'g') AS d,
         coalesce(nullif(trim(p.mobile_phone), ''), nullif(trim(p.work_phone), '')) AS alternate_phone,
         trim(p.address_line1) AS address1, trim(p.address_state) AS state_province, trim(p.address_zip_code) AS postal_code
  FROM a
  LEFT JOIN e ON e.employee_number = a.employee_number AND e.company_id = a.company_id
  LEFT JOIN p ON p.employee_id = coalesce(CASE WHEN trim(e.employee_id) <> '' THEN e.employee_id END,
                                          CASE WHEN trim(a.employee_id) <> '' THEN a.employee_id END)
), t AS (
  SELECT *, CASE WHEN length(d) = 10 THEN d WHEN length(d) = 11 AND d LIKE '1%' THEN substr(d, 2) END AS ten FROM j
)
SELECT employee_number, company_id,
  CASE WHEN ten IS NOT NULL THEN substr(ten, 1, 3) || '-' || substr(ten, 4, 3) || '-' || substr(ten, 7, 4) ELSE trim(home_phone) END AS phone,
  alternate_phone,
  CASE WHEN regexp_matches(original_hire_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(original_hire_date, 1, 10), '%Y-%m-%d')::DATE END,
  CASE WHEN regexp_matches(ended, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(ended, 1, 10), '%Y-%m-%d')::DATE END,
  CASE WHEN regexp_matches(employee_status_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(employee_status_start_date, 1, 10), '%Y-%m-%d')::DATE END,
  CASE WHEN regexp_matches(employee_status_expected_end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(employee_status_expected_end_date, 1, 10), '%Y-%m-%d')::DATE END,
  address1, state_province, postal_code
FROM t
