-- Travel users of every assigned employee checked before sending, errors in a fixed order.
WITH a AS (
  SELECT * FROM assignment QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), e AS (
  SELECT * FROM employment WHERE trim(employee_number) <> '' AND trim(company_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), p AS (
  SELECT * FROM person WHERE trim(employee_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_no) = 1
), x AS (
  SELECT a.employee_number, a.company_id, trim(p.email_address) AS u, p.first_name, p.last_name
  FROM a
  LEFT JOIN e ON e.employee_number = a.employee_number AND e.company_id = a.company_id
  LEFT JOIN p ON p.employee_id = coalesce(CASE WHEN trim(e.employee_id) <> '' THEN e.employee_id END,
                                          CASE WHEN trim(a.employee_id) <> '' THEN a.employee_id END)
)
SELECT employee_number, company_id, len(errors) = 0 AS valid, errors FROM (
  SELECT employee_number, company_id, list_filter([
    CASE WHEN coalesce(trim(employee_number), '') = '' THEN 'missing_external_id' END,
    CASE WHEN coalesce(u, '') = '' THEN 'missing_user_name' END,
    CASE WHEN coalesce(u, '') <> '' AND NOT contains(u, '@') THEN 'invalid_user_name' END,
    CASE WHEN coalesce(trim(first_name), '') = '' THEN 'missing_given_name' END,
    CASE WHEN coalesce(trim(last_name), '') = '' THEN 'missing_family_name' END
  ], lambda v: v IS NOT NULL) AS errors
  FROM x
)
