-- Canonical employee per employment key by field-level survivorship.
WITH e AS (
  SELECT * FROM employment QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), a AS (
  SELECT * FROM assignment WHERE trim(employee_number) <> '' AND trim(company_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), p AS (
  SELECT * FROM person WHERE trim(employee_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_no) = 1
)
SELECT e.employee_number, e.company_id,
       trim(p.first_name) AS first_name,
       trim(p.last_name) AS last_name,
       nullif(lower(trim(p.email_address)), '') AS email,
       nullif(right(regexp_replace(coalesce(CASE WHEN trim(p.work_phone) <> '' THEN p.work_phone END,
                                            CASE WHEN trim(p.mobile_phone) <> '' THEN p.mobile_phone END), '[^0-9]', '', 'g'), 10), '') AS phone,
       coalesce(nullif(trim(e.job_title), ''), nullif(trim(a.job_title), '')) AS job_title,
       coalesce(nullif(trim(e.primary_job_code), ''), nullif(trim(a.primary_job_code), '')) AS primary_job_code,
       coalesce(nullif(trim(e.employee_type_code), ''), nullif(trim(a.employee_type_code), '')) AS employee_type_code,
       coalesce(nullif(trim(e.cost_center), ''), nullif(trim(e.cost_center_code), ''), nullif(trim(a.primary_project_code), '')) AS cost_center,
       CASE WHEN p.row_no IS NOT NULL THEN trim(p.address_state) END AS address_state,
       CASE WHEN p.row_no IS NOT NULL THEN trim(p.address_zip_code) END AS address_zip
FROM e
LEFT JOIN a ON a.employee_number = e.employee_number AND a.company_id = e.company_id
LEFT JOIN p ON p.employee_id = coalesce(CASE WHEN trim(e.employee_id) <> '' THEN e.employee_id END,
                                        CASE WHEN trim(a.employee_id) <> '' THEN a.employee_id END)
