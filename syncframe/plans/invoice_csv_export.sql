-- Flat invoice rows with effective amount and first line description.
SELECT row_no, invoice_number, vendor_id, invoice_date, due_date,
  coalesce(total_amount, coalesce(list_sum(list_transform(line_items, lambda x: x.amount)), 0))::DECIMAL(18, 2),
  coalesce(CASE WHEN trim(line_items[1].description) <> '' THEN line_items[1].description END,
           CASE WHEN trim(description) <> '' THEN description END),
  po_number
FROM invoice_feed
