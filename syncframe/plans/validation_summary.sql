-- Total, valid, invalid and valid rate of the invoice records.
WITH i AS (
  SELECT *,
    CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(invoice_date, '%Y-%m-%d')::DATE END AS inv,
    CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(due_date, '%Y-%m-%d')::DATE END AS due
  FROM invoice_feed
), v AS (
  SELECT NOT (trim(coalesce(invoice_number, '')) = '' OR trim(coalesce(vendor_id, '')) = '' OR inv IS NULL
    OR (trim(coalesce(due_date, '')) <> '' AND due IS NULL) OR coalesce(len(line_items), 0) = 0
    OR coalesce(list_bool_or(list_transform(line_items, lambda x: x.amount IS NULL OR x.amount <= 0)), false)
    OR (total_amount IS NOT NULL AND total_amount <= 0) OR (inv IS NOT NULL AND due IS NOT NULL AND due < inv)) AS valid
  FROM i
)
SELECT count(*) AS total, count(*) FILTER (WHERE valid) AS valid, count(*) FILTER (WHERE NOT valid) AS invalid,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE valid) / count(*) ELSE 0.0 END AS rate
FROM v
