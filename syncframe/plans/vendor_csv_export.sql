-- Vendor records as flat CSV rows: nested address when present, else flat; default country, method and terms.
SELECT row_no, trim(name) AS name, trim(email) AS email,
  CASE WHEN address IS NOT NULL THEN nullif(trim(address.line1), '') ELSE nullif(trim(address_line1), '') END,
  CASE WHEN address IS NOT NULL THEN nullif(trim(address.city), '') ELSE nullif(trim(address_city), '') END,
  CASE WHEN address IS NOT NULL THEN nullif(trim(address.state), '') ELSE nullif(trim(address_state), '') END,
  CASE WHEN address IS NOT NULL THEN nullif(trim(address.zip), '') ELSE nullif(trim(address_zip), '') END,
  coalesce(nullif(trim(address.country), ''), 'US') AS country,
  coalesce(nullif(upper(trim(payment_method)), ''), 'ACH') AS payment_method,
  CASE WHEN payment_term_days IS NULL OR payment_term_days = 0 THEN 30 ELSE payment_term_days END AS payment_term_days
FROM vendor_feed
