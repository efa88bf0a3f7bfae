-- Required driver fields of every assigned employee, errors in a fixed order.
WITH a AS (
  SELECT * FROM assignment QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), e AS (
  SELECT * FROM employment WHERE trim(employee_number) <> '' AND trim(company_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), p AS (
  SELECT * FROM person WHERE trim(employee_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_no) = 1
), x AS (
  SELECT a.employee_number, a.company_id, nullif(trim(e.primary_job_code), '') AS job,
    p.first_name, p.last_name, trim(p.email_address) AS email, p.address_line1, p.address_city, p.address_state, p.address_zip_code,
    CASE WHEN regexp_matches(e.original_hire_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(substr(e.original_hire_date, 1, 10), '%Y-%m-%d')::DATE END AS start_date
  FROM a
  LEFT JOIN e ON e.employee_number = a.employee_number AND e.company_id = a.company_id
  LEFT JOIN p ON p.employee_id = coalesce(CASE WHEN trim(e.employee_id) <> '' THEN e.employee_id END,
                                          CASE WHEN trim(a.employee_id) <> '' THEN a.employee_id END)
)
SELECT employee_number, company_id, len(errors) = 0 AS valid, errors FROM (
  SELECT employee_number, company_id, list_filter([
    CASE WHEN coalesce(trim(employee_number), '') = '' THEN 'missing_employee_id1' END,
    CASE WHEN job IS NULL OR NOT regexp_matches(right(job, 1), '[0-9]') THEN 'missing_program' END,
    CASE WHEN coalesce(trim(first_name), '') = '' THEN 'missing_first_name' END,
    CASE WHEN coalesce(trim(last_name), '') = '' THEN 'missing_last_name' END,
    CASE WHEN coalesce(email, '') = '' THEN 'missing_email' END,
    CASE WHEN coalesce(email, '') <> '' AND NOT contains(email, '@') THEN 'invalid_email' END,
    CASE WHEN coalesce(trim(address_line1), '') = '' THEN 'missing_address1' END,
    CASE WHEN coalesce(trim(address_city), '') = '' THEN 'missing_city' END,
    CASE WHEN coalesce(trim(address_state), '') = '' THEN 'missing_state' END,
    CASE WHEN coalesce(trim(address_zip_code), '') = '' THEN 'missing_postal_code' END,
    CASE WHEN start_date IS NULL THEN 'missing_start_date' END
  ], lambda v: v IS NOT NULL) AS errors
  FROM x
)
