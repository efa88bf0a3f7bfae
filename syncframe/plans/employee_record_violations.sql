-- Entity rules over assembled employees: number, email, names, state, country, phone and hire date.
WITH e AS (
  SELECT * FROM employment QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), p AS (
  SELECT * FROM person WHERE trim(employee_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_no) = 1
), x AS (
  SELECT e.employee_number, e.company_id, e.original_hire_date AS hire, trim(e.original_hire_date) AS h,
    p.email_address, p.first_name, p.last_name, p.address_state, p.address_country,
    coalesce(CASE WHEN trim(p.work_phone) <> '' THEN p.work_phone END, CASE WHEN trim(p.mobile_phone) <> '' THEN p.mobile_phone END) AS phone
  FROM e LEFT JOIN p ON p.employee_id = CASE WHEN trim(e.employee_id) <> '' THEN e.employee_id END
), d AS (
  SELECT *,
    regexp_extract(h, '^([0-9]{4})-([0-9]{1,2})-( [0-9]|[0-9]{1,2})(T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(Z|\.[0-9]{1,6}Z)?)?$', ['y', 'm', 'd', 't', 'hh', 'mi', 'ss']) AS iso,
    regexp_matches(h, '^([0-9]{4})-([0-9]{1,2})-( [0-9]|[0-9]{1,2})(T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(Z|\.[0-9]{1,6}Z)?)?$') AS is_iso,
    regexp_extract(h, '^([0-9]{1,2})/( [0-9]|[0-9]{1,2})/([0-9]{4})$', ['a', 'b', 'y']) AS sl,
    regexp_matches(h, '^([0-9]{1,2})/( [0-9]|[0-9]{1,2})/([0-9]{4})$') AS is_slash,
    regexp_replace(phone, '[\s\-\.\(\)]', '', 'g') AS ph
  FROM x
), v AS (
  SELECT *,
    (is_iso AND try_strptime(iso.y || '-' || lpad(iso.m, 2, '0') || '-' || lpad(trim(iso.d), 2, '0'), '%Y-%m-%d') IS NOT NULL
       AND (iso.t = '' OR (TRY_CAST(iso.hh AS INT) <= 23 AND TRY_CAST(iso.mi AS INT) <= 59 AND TRY_CAST(iso.ss AS INT) <= 59)))
    OR (is_slash AND (try_strptime(sl.y || '-' || lpad(sl.a, 2, '0') || '-' || lpad(trim(sl.b), 2, '0'), '%Y-%m-%d') IS NOT NULL
                      OR (NOT contains(sl.b, ' ') AND try_strptime(sl.y || '-' || lpad(sl.b, 2, '0') || '-' || lpad(sl.a, 2, '0'), '%Y-%m-%d') IS NOT NULL))) AS date_ok
  FROM d
)
SELECT employee_number, company_id, r.rule, r.value FROM v, LATERAL (VALUES
  ('employee_number', employee_number, coalesce(trim(employee_number), '') = '' OR NOT regexp_matches(trim(employee_number), '^[A-Za-z0-9]{1,20}$')),
  ('email', email_address, coalesce(trim(email_address), '') <> '' AND NOT regexp_matches(trim(email_address), '^[^@\s]+@[^@\s]+\.[^@\s]+$')),
  ('first_name', first_name, coalesce(trim(first_name), '') = ''),
  ('last_name', last_name, coalesce(trim(last_name), '') = ''),
  ('state', address_state, coalesce(trim(address_state), '') <> '' AND upper(trim(address_state)) NOT IN (
    'AL', 'AK', 'AZ', 'AR', 'CA', 'CO', 'CT', 'DE', 'FL', 'GA', 'HI', 'ID', 'IL', 'IN', 'IA', 'KS', 'KY', 'LA', 'ME', 'MD',
    'MA', 'MI', 'MN', 'MS', 'MO', 'MT', 'NE', 'NV', 'NH', 'NJ', 'NM', 'NY', 'NC', 'ND', 'OH', 'OK', 'OR', 'PA', 'RI', 'SC',
    'SD', 'TN', 'TX', 'UT', 'VT', 'VA', 'WA', 'WV', 'WI', 'WY', 'DC', 'PR', 'VI', 'GU', 'AS', 'MP')),
  ('country', address_country, coalesce(trim(address_country), '') <> '' AND upper(trim(address_country)) NOT IN (
    'US', 'CA', 'MX', 'GB', 'DE', 'FR', 'IT', 'ES', 'JP', 'CN', 'AU', 'NZ', 'BR', 'AR', 'IN', 'RU', 'KR', 'SG', 'HK', 'TW')),
  ('phone', phone, phone IS NOT NULL AND NOT (length(ph) >= 10 AND regexp_matches(ph, '^\+?[0-9]+$'))),
  ('hire_date', hire, coalesce(h, '') <> '' AND NOT date_ok)
) AS r(rule, value, failed)
WHERE r.failed
