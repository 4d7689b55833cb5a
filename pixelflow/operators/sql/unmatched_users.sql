WITH r AS (SELECT COALESCE(NULLIF(user_id, ''), CASE WHEN json_type(payload, '$.user.id') = 'VARCHAR' THEN NULLIF(json_extract_string(payload, '$.user.id'), '') WHEN json_type(payload, '$.user.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') AND TRY_CAST(json_extract_string(payload, '$.user.id') AS DOUBLE) <> 0 THEN json_extract_string(payload, '$.user.id') END) AS uid, created_at FROM collected_events)
SELECT uid AS user_id, COUNT(*) AS events, MIN(created_at) AS first_seen, MAX(created_at) AS last_seen
FROM r WHERE uid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_profiles p WHERE p.id = r.uid)
GROUP BY uid
