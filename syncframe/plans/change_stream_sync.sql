-- The expense plan over the latest change of each employment key: dated rows first, then change time, then row_no.
WITH shaped AS (
  SELECT *, trim(date_time_changed) AS dtc FROM employment
), timed AS (
  SELECT *, epoch_us(CASE
      WHEN regexp_matches(dtc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dtc || 'T00:00:00Z' AS TIMESTAMPTZ)
      WHEN regexp_matches(dtc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$') THEN TRY_CAST(dtc AS TIMESTAMPTZ)
      WHEN regexp_matches(dtc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$') THEN TRY_CAST(dtc || 'Z' AS TIMESTAMPTZ)
    END) AS changed_us
  FROM shaped
), emp AS (
  SELECT * FROM timed
  QUALIFY row_number() OVER (PARTITION BY employee_number, company_id
                             ORDER BY changed_us IS NOT NULL DESC, coalesce(changed_us, -9223372036854775807) DESC, row_no DESC) = 1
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
), t AS (
  SELECT * FROM (
    SELECT lower(trim(email)) AS match_email,
           coalesce(nullif(trim(uuid), ''), nullif(trim(id), '')) AS target_id,
           email AS t_email, first_name AS t_first_name, last_name AS t_last_name, role AS t_role, phone AS t_phone,
           row_number() OVER (PARTITION BY lower(trim(email)) ORDER BY row_no DESC) AS rn
    FROM expense_target
    WHERE trim(coalesce(email, '')) <> '' AND coalesce(nullif(trim(uuid), ''), nullif(trim(id), '')) IS NOT NULL
  ) WHERE rn = 1
), j AS (
  SELECT d.*, t.target_id,
         max(d.employment_row) OVER (PARTITION BY d.email) AS winner,
         list_filter([
           CASE WHEN (CASE WHEN trim(d.email) <> '' THEN d.email END) IS DISTINCT FROM (CASE WHEN trim(t.t_email) <> '' THEN t.t_email END) THEN 'email' END,
           CASE WHEN (CASE WHEN trim(d.first_name) <> '' THEN d.first_name END) IS DISTINCT FROM (CASE WHEN trim(t.t_first_name) <> '' THEN t.t_first_name END) THEN 'first_name' END,
           CASE WHEN (CASE WHEN trim(d.last_name) <> '' THEN d.last_name END) IS DISTINCT FROM (CASE WHEN trim(t.t_last_name) <> '' THEN t.t_last_name END) THEN 'last_name' END,
           CASE WHEN d.role IS DISTINCT FROM (CASE WHEN trim(t.t_role) <> '' THEN t.t_role END) THEN 'role' END,
           CASE WHEN (CASE WHEN trim(d.phone) <> '' THEN d.phone END) IS DISTINCT FROM (CASE WHEN trim(t.t_phone) <> '' THEN t.t_phone END) THEN 'phone' END
         ], lambda x: x IS NOT NULL) AS changed
  FROM d LEFT JOIN t ON t.match_email = d.email
)
SELECT employee_number, company_id, email,
       CASE WHEN email IS NULL THEN 'error'
            WHEN employment_row <> winner THEN 'skip'
            WHEN target_id IS NULL THEN 'create'
            WHEN len(changed) > 0 THEN 'update'
            ELSE 'skip' END AS action,
       target_id
FROM j
