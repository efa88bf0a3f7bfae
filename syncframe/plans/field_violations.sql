-- One row per person row and failed contact rule.
WITH r AS (
  SELECT row_no, 'email_address' AS rule, email_address AS value,
    trim(coalesce(email_address, '')) = '' OR NOT regexp_full_match(trim(email_address), '[^@\s]+@[^@\s]+\.[^@\s]+') AS failed FROM person
  UNION ALL SELECT row_no, 'address_state', address_state, trim(coalesce(address_state, '')) <> '' AND upper(trim(address_state)) NOT IN (
    'AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD',
    'MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC',
    'SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC','PR','VI','GU','AS','MP') FROM person
  UNION ALL SELECT row_no, 'work_phone', work_phone, trim(coalesce(work_phone, '')) <> '' AND NOT (
    regexp_full_match(regexp_replace(work_phone, '[\s\-\.\(\)]', '', 'g'), '\+?[0-9]+') AND length(regexp_replace(work_phone, '[\s\-\.\(\)]', '', 'g')) >= 10) FROM person
  UNION ALL SELECT row_no, 'home_phone', home_phone, trim(coalesce(home_phone, '')) <> '' AND NOT (
    regexp_full_match(regexp_replace(home_phone, '[\s\-\.\(\)]', '', 'g'), '\+?[0-9]+') AND length(regexp_replace(home_phone, '[\s\-\.\(\)]', '', 'g')) >= 10) FROM person
  UNION ALL SELECT row_no, 'mobile_phone', mobile_phone, trim(coalesce(mobile_phone, '')) <> '' AND NOT (
    regexp_full_match(regexp_replace(mobile_phone, '[\s\-\.\(\)]', '', 'g'), '\+?[0-9]+') AND length(regexp_replace(mobile_phone, '[\s\-\.\(\)]', '', 'g')) >= 10) FROM person
  UNION ALL SELECT row_no, 'address_zip_code', address_zip_code, trim(coalesce(address_zip_code, '')) <> ''
    AND NOT regexp_full_match(trim(address_zip_code), '[0-9]{5}(-[0-9]{4})?') FROM person
)
SELECT row_no, rule, value FROM r WHERE failed
