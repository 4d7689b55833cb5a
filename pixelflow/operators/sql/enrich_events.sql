WITH p AS (
  SELECT id, arg_max_null(email, file_pos) AS email, arg_max_null(loyalty_status, file_pos) AS loyalty_status,
         arg_max_null(country, file_pos) AS country
  FROM crm_profiles WHERE id IS NOT NULL GROUP BY id),
r AS (
  SELECT *, COALESCE(NULLIF(user_id, ''),
    CASE WHEN json_type(payload, '$.user.id') = 'VARCHAR' THEN NULLIF(json_extract_string(payload, '$.user.id'), '')
         WHEN json_type(payload, '$.user.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
          AND TRY_CAST(json_extract_string(payload, '$.user.id') AS DOUBLE) <> 0
         THEN json_extract_string(payload, '$.user.id') END) AS uid,
    CASE WHEN json_type(payload, '$.user.email') = 'VARCHAR' THEN NULLIF(json_extract_string(payload, '$.user.email'), '') END AS pemail
  FROM collected_events)
SELECT r.id, r.id AS raw_event_id, r.event_type, r.session_id, r.uid AS user_id, r.payload,
  COALESCE(NULLIF(p.email, ''), r.pemail) AS user_email, NULLIF(p.loyalty_status, '') AS loyalty_status,
  NULLIF(p.country, '') AS country, r.created_at, TIMESTAMP '2025-07-01 00:00:00' AS enriched_at
FROM r LEFT JOIN p ON p.id = r.uid
