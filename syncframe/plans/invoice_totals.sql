-- Exact line sum, effective total and mismatch of every invoice record.
WITH i AS (
  SELECT row_no, total_amount,
    coalesce(list_sum(list_transform(line_items, lambda x: x.amount)), 0)::DECIMAL(18, 2) AS ls
  FROM invoice_feed
)
SELECT row_no, ls, coalesce(total_amount, ls)::DECIMAL(18, 2), total_amount IS NOT NULL AND total_amount <> ls FROM i
