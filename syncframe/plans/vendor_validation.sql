-- Vendor records checked before submission: name of two characters or more, email shape, terms not negative.
SELECT row_no, len(errors) = 0 AS valid, errors FROM (
  SELECT row_no, list_filter([
    CASE WHEN name IS NULL OR length(trim(name)) < 2 THEN 'invalid_name' END,
    CASE WHEN coalesce(trim(email), '') <> '' AND NOT regexp_matches(trim(email), '^[^@\s]+@[^@\s]+\.[^@\s]+$') THEN 'invalid_email' END,
    CASE WHEN payment_term_days < 0 THEN 'negative_terms' END
  ], lambda e: e IS NOT NULL) AS errors
  FROM vendor_feed
)
