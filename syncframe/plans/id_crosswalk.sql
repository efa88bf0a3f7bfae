-- Employee number to travel user id: target ids, then phase 1 creates, then phase 2 creates, later winning.
WITH fetches AS (
  SELECT endpoint, page_no, body::JSON AS doc FROM landed_pages
  WHERE endpoint = 'travel/Users' AND status_code = 200 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY endpoint, page_no ORDER BY fetched_at DESC, row_no DESC) = 1
), pages AS (
  SELECT endpoint, page_no, doc, CASE
      WHEN json_type(doc) = 'ARRAY' THEN doc
      WHEN json_type(doc, '$.Resources') = 'ARRAY' THEN json_extract(doc, '$.Resources')
      WHEN json_type(doc, '$.users') = 'ARRAY' THEN json_extract(doc, '$.users')
      WHEN json_type(doc, '$.vendors') = 'ARRAY' THEN json_extract(doc, '$.vendors')
      WHEN json_type(doc, '$.bills') = 'ARRAY' THEN json_extract(doc, '$.bills')
      WHEN json_type(doc, '$.payments') = 'ARRAY' THEN json_extract(doc, '$.payments')
      WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_extract(doc, '$.items')
      WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data')
      WHEN json_type(doc, '$.content') = 'ARRAY' THEN json_extract(doc, '$.content')
      WHEN json_type(doc, '$.values') = 'ARRAY' THEN json_extract(doc, '$.values')
      WHEN json_type(doc, '$.results') = 'ARRAY' THEN json_extract(doc, '$.results')
      ELSE json_array(doc) END AS recs
  FROM fetches
), positions AS (
  SELECT endpoint, page_no, recs, unnest(generate_series(0, json_array_length(recs)::BIGINT - 1)) AS position FROM pages
), records AS (
  SELECT endpoint, page_no, position, json_extract(recs, '$[' || position || ']') AS rec,
         coalesce(json_extract_string(recs, '$[' || position || '].id'), json_extract_string(recs, '$[' || position || '].uuid')) AS record_id
  FROM positions
), tu AS (
  SELECT page_no, position, record_id AS target_id, json_extract_string(rec, '$.externalId') AS external_id,
    json_extract_string(rec, '$.userName') AS user_name
  FROM records WHERE record_id IS NOT NULL
), ext_map AS (
  SELECT nullif(trim(external_id), '') AS k, arg_max_null(target_id, (page_no, position)) AS id FROM tu WHERE nullif(trim(external_id), '') IS NOT NULL GROUP BY 1
), name_map AS (
  SELECT trim(user_name) AS k, arg_max_null(target_id, (page_no, position)) AS id FROM tu WHERE trim(user_name) IS NOT NULL GROUP BY 1
), a AS (
  SELECT * FROM assignment QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), e AS (
  SELECT * FROM employment WHERE trim(employee_number) <> '' AND trim(company_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), p AS (
  SELECT * FROM person WHERE trim(employee_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_no) = 1
), s AS (
  SELECT * FROM supervisor WHERE trim(employee_number) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY row_no DESC) = 1
), x AS (
  SELECT a.employee_number, a.company_id,
    CASE WHEN s.row_no IS NULL THEN NULL WHEN coalesce(trim(s.supervisor_employee_id), '') = '' THEN 1 ELSE 2 END AS phase,
    nullif(trim(p.email_address), '') AS email, nullif(trim(p.first_name), '') AS first_name, nullif(trim(p.last_name), '') AS last_name,
    nullif(trim(s.supervisor_employee_number), '') AS sup_number
  FROM a
  LEFT JOIN e ON e.employee_number = a.employee_number AND e.company_id = a.company_id
  LEFT JOIN p ON p.employee_id = coalesce(CASE WHEN trim(e.employee_id) <> '' THEN e.employee_id END,
                                          CASE WHEN trim(a.employee_id) <> '' THEN a.employee_id END)
  LEFT JOIN s ON s.employee_number = a.employee_number
), m AS (
  SELECT x.*, coalesce(em.id, nm.id) AS matched
  FROM x LEFT JOIN ext_map em ON em.k = trim(x.employee_number) LEFT JOIN name_map nm ON nm.k = x.email
), plan AS (
  SELECT employee_number, company_id, phase,
    CASE WHEN phase IS NULL OR email IS NULL OR first_name IS NULL OR last_name IS NULL THEN 'skip'
         WHEN matched IS NOT NULL THEN 'update' ELSE 'create' END AS action,
    CASE WHEN phase IS NULL THEN 'no_supervisor_row'
         WHEN email IS NULL OR first_name IS NULL OR last_name IS NULL THEN 'invalid' END AS reason,
    CASE WHEN phase IS NULL OR email IS NULL OR first_name IS NULL OR last_name IS NULL THEN NULL
         WHEN matched IS NOT NULL THEN matched ELSE 'tp_' || substr(sha256(trim(employee_number)), 1, 16) END AS target_id,
    CASE WHEN phase = 2 THEN sup_number END AS manager_number
  FROM m
), cw_src AS (
  SELECT nullif(trim(external_id), '') AS employee_number, target_id, 'target' AS source, 0 AS rnk, page_no AS pg, position AS pos FROM tu
  UNION ALL
  SELECT nullif(trim(employee_number), ''), target_id, 'phase' || phase, phase, 0, 0 FROM plan WHERE action = 'create'
), crosswalk AS (
  SELECT employee_number, arg_max_null(target_id, (rnk, pg, pos)) AS target_id, arg_max_null(source, (rnk, pg, pos)) AS source
  FROM cw_src WHERE employee_number IS NOT NULL AND target_id IS NOT NULL GROUP BY 1
)
SELECT employee_number, target_id, source FROM crosswalk
