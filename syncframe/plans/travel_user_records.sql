-- Travel user of each assigned employee: user name with case kept, '+' dialling phone, gender, language and active flag.
WITH a AS (
  SELECT * FROM assignment QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), e AS (
  SELECT * FROM employment WHERE trim(employee_number) <> '' AND trim(company_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), p AS (
  SELECT * FROM person WHERE trim(employee_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_no) = 1
), j AS (
  SELECT a.employee_number, a.company_id, e.row_no AS erow, e.employee_status_code AS code, e.termination_date,
         p.email_address, p.gender, p.language_code,
         nullif(trim(regexp_replace(trim(p.country_code), '^\+', '')), '') AS cc,
         coalesce(nullif(trim(p.work_phone), ''), nullif(trim(p.mobile_phone), ''), nullif(trim(p.home_phone), '')) AS number
  FROM a
  LEFT JOIN e ON e.employee_number = a.employee_number AND e.company_id = a.company_id
  LEFT JOIN p ON p.employee_id = coalesce(CASE WHEN trim(e.employee_id) <> '' THEN e.employee_id END,
                                          CASE WHEN trim(a.employee_id) <> '' THEN a.employee_id END)
)
SELECT employee_number, company_id,
  trim(email_address) AS user_name,
  CASE WHEN number IS NOT NULL THEN '+' || coalesce(cc, '1') || number END AS phone,
  CASE WHEN upper(trim(gender)) IN ('M', 'MALE') THEN 'M' WHEN upper(trim(gender)) IN ('F', 'FEMALE') THEN 'F' END AS gender,
  nullif(trim(language_code), '') AS language,
  nullif(trim(language_code), '') AS locale,
  CASE WHEN erow IS NULL THEN NULL
       WHEN nullif(trim(code), '') IS NOT NULL THEN upper(trim(code)) = 'A'
       ELSE coalesce(trim(termination_date), '') = '' END AS active
FROM j
