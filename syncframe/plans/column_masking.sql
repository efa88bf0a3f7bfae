-- uuid and external id masked: 4 characters at each end, at most 10 stars between.
SELECT row_no,
  CASE WHEN uuid IS NULL THEN NULL WHEN length(uuid) <= 8 THEN repeat('*', length(uuid))
       ELSE left(uuid, 4) || repeat('*', least(length(uuid) - 8, 10)) || right(uuid, 4) END,
  CASE WHEN external_id IS NULL THEN NULL WHEN length(external_id) <= 8 THEN repeat('*', length(external_id))
       ELSE left(external_id, 4) || repeat('*', least(length(external_id) - 8, 10)) || right(external_id, 4) END
FROM expense_target
