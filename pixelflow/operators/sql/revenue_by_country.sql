WITH p AS (SELECT country, CASE WHEN json_type(payload, '$.ecommerce.currency') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(payload, '$.ecommerce.currency') END AS currency, CASE WHEN json_type(payload, '$.ecommerce.revenue') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(payload, '$.ecommerce.revenue') AS DECIMAL(38, 6)) END AS revenue
  FROM enriched_history WHERE event_type = 'purchase')
SELECT country, currency, COUNT(*) AS orders, SUM(revenue) AS revenue,
  CAST(SUM(revenue) AS DOUBLE) / COUNT(revenue) AS avg_order FROM p GROUP BY country, currency
