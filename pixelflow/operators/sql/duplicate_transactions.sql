WITH t AS (SELECT id, CASE WHEN json_type(payload, '$.ecommerce.transaction_id') = 'VARCHAR'
    THEN NULLIF(json_extract_string(payload, '$.ecommerce.transaction_id'), '') END AS tx, COALESCE(CASE WHEN json_type(payload, '$.ecommerce.revenue') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(payload, '$.ecommerce.revenue') AS DECIMAL(38, 6)) END, 0) AS rev
  FROM collected_events WHERE event_type = 'purchase')
SELECT tx AS transaction_id, COUNT(*) AS copies, MIN(id) AS first_id, MAX(id) AS last_id,
  CAST(SUM(rev) - arg_min(rev, id) AS DECIMAL(38, 6)) AS extra_revenue
FROM t WHERE tx IS NOT NULL GROUP BY tx HAVING COUNT(*) >= 2
