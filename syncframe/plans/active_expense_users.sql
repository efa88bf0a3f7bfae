-- Active expense users: not retired and with a role that has access (a missing role is MEMBER).
WITH t AS (
  SELECT coalesce(nullif(trim(uuid), ''), nullif(trim(id), '')) AS target_id, email, role, retired FROM expense_target
  WHERE coalesce(nullif(trim(uuid), ''), nullif(trim(id), '')) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coalesce(nullif(trim(uuid), ''), nullif(trim(id), '')) ORDER BY row_no DESC) = 1
)
SELECT target_id, lower(nullif(trim(email), '')) AS email, coalesce(upper(nullif(trim(role), '')), 'MEMBER') AS role
FROM t WHERE NOT coalesce(retired, false) AND coalesce(upper(nullif(trim(role), '')), 'MEMBER') <> 'NO_ACCESS'
