-- Cleaned contact fields of every person row.
WITH p AS (SELECT *, regexp_replace(work_phone, '[^0-9]', '', 'g') AS d FROM person),
q AS (
  SELECT *, CASE WHEN length(d) = 10 THEN d WHEN length(d) = 11 AND d LIKE '1%' THEN substr(d, 2) END AS ten,
         coalesce(trim(address_line1), '') <> '' AND coalesce(trim(address_city), '') <> ''
         AND coalesce(trim(address_state), '') <> '' AND coalesce(trim(address_zip_code), '') <> '' AS complete
  FROM p
)
SELECT row_no, trim(first_name), trim(last_name), trim(concat_ws(' ', trim(first_name), trim(last_name))),
       nullif(lower(trim(email_address)), ''),
       CASE WHEN ten IS NOT NULL THEN substr(ten, 1, 3) || '-' || substr(ten, 4, 3) || '-' || substr(ten, 7, 4) ELSE trim(work_phone) END,
       complete,
       complete AND (coalesce(trim(address_country), '') = '' OR upper(trim(address_country)) IN ('US', 'USA'))
FROM q
