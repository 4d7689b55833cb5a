SELECT event_type,
  CASE WHEN NULLIF(user_id, '') IS NOT NULL THEN 'column' WHEN (CASE WHEN json_type(payload, '$.user.id') = 'VARCHAR' THEN NULLIF(json_extract_string(payload, '$.user.id'), '') WHEN json_type(payload, '$.user.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') AND TRY_CAST(json_extract_string(payload, '$.user.id') AS DOUBLE) <> 0 THEN json_extract_string(payload, '$.user.id') END) IS NOT NULL THEN 'payload' ELSE 'anonymous' END AS source,
  COUNT(*) AS events
FROM collected_events GROUP BY ALL
