WITH p AS (SELECT loyalty_status AS tier, CASE WHEN json_type(payload, '$.ecommerce.revenue') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(payload, '$.ecommerce.revenue') AS DECIMAL(38, 6)) END AS revenue FROM enriched_history WHERE event_type = 'purchase'),
g AS (SELECT tier, SUM(revenue) AS s FROM p GROUP BY tier)
SELECT COALESCE(tier, 'unknown') AS loyalty_status, CAST(ROUND(s, 2) AS DOUBLE) AS revenue FROM g ORDER BY revenue DESC NULLS LAST
