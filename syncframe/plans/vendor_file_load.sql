-- Typed vendors with flat-or-nested address and defaults.
SELECT row_no, nullif(trim(name), ''),
  coalesce(nullif(trim(address_line1), ''), nullif(trim(address.line1), '')),
  coalesce(nullif(trim(address_city), ''), nullif(trim(address.city), '')),
  coalesce(nullif(trim(address_state), ''), nullif(trim(address.state), '')),
  coalesce(nullif(trim(address_zip), ''), nullif(trim(address.zip), '')),
  coalesce(nullif(trim(address.country), ''), 'US'),
  coalesce(nullif(upper(trim(payment_method)), ''), 'ACH'),
  coalesce(payment_term_days, 30)
FROM vendor_feed
