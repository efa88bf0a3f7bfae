-- Ordered validation errors of every invoice record.
WITH i AS (
  SELECT *,
    CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(invoice_date, '%Y-%m-%d')::DATE END AS inv,
    CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(due_date, '%Y-%m-%d')::DATE END AS due
  FROM invoice_feed
), e AS (
  SELECT row_no, list_filter([
    CASE WHEN trim(coalesce(invoice_number, '')) = '' THEN 'missing_number' END,
    CASE WHEN trim(coalesce(vendor_id, '')) = '' THEN 'missing_vendor' END,
    CASE WHEN inv IS NULL THEN 'bad_invoice_date' END,
    CASE WHEN trim(coalesce(due_date, '')) <> '' AND due IS NULL THEN 'bad_due_date' END,
    CASE WHEN coalesce(len(line_items), 0) = 0 THEN 'no_lines' END,
    CASE WHEN coalesce(list_bool_or(list_transform(line_items, lambda x: x.amount IS NULL OR x.amount <= 0)), false) THEN 'bad_line_amount' END,
    CASE WHEN total_amount IS NOT NULL AND total_amount <= 0 THEN 'bad_total' END,
    CASE WHEN inv IS NOT NULL AND due IS NOT NULL AND due < inv THEN 'due_before_invoice' END
  ], lambda x: x IS NOT NULL) AS errors FROM i
)
SELECT row_no, len(errors) = 0 AS valid, errors FROM e
