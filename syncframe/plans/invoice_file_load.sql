-- Typed invoices under strict yyyy-MM-dd dates, with the vendor-scoped default external id.
WITH i AS (
  SELECT *, CASE WHEN regexp_matches(invoice_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(invoice_date, '%Y-%m-%d')::DATE END AS inv,
            CASE WHEN regexp_matches(due_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(due_date, '%Y-%m-%d')::DATE END AS due_parsed
  FROM invoice_feed
)
SELECT row_no, inv AS invoice_date,
  coalesce(due_parsed, (inv + to_days(coalesce(payment_term_days, 30)))::DATE) AS due,
  vendor_id || ':' || nullif(trim(invoice_number), '') AS external_id,
  coalesce(len(line_items), 0)::INT AS line_count,
  total_amount AS total,
  inv IS NULL AS rejected
FROM i
