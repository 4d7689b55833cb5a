SELECT raw_event_id, event_type,
  CASE WHEN json_type(payload, '$.user.id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(payload, '$.user.id') END AS payload_user_id, CASE WHEN json_type(payload, '$.user.email') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(payload, '$.user.email') END AS payload_user_email,
  CASE WHEN json_type(payload, '$.ecommerce.transaction_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(payload, '$.ecommerce.transaction_id') END AS transaction_id, CASE WHEN json_type(payload, '$.ecommerce.revenue') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(payload, '$.ecommerce.revenue') AS DECIMAL(38, 6)) END AS revenue,
  CASE WHEN json_type(payload, '$.ecommerce.currency') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(payload, '$.ecommerce.currency') END AS currency,
  CASE WHEN json_type(payload, '$.ecommerce.checkout_step') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(payload, '$.ecommerce.checkout_step') AS INTEGER)
       WHEN json_type(payload, '$.ecommerce.checkout_step') = 'DOUBLE'
        AND TRY_CAST(json_extract_string(payload, '$.ecommerce.checkout_step') AS DOUBLE) = floor(TRY_CAST(json_extract_string(payload, '$.ecommerce.checkout_step') AS DOUBLE))
       THEN TRY_CAST(TRY_CAST(json_extract_string(payload, '$.ecommerce.checkout_step') AS DOUBLE) AS INTEGER) END AS checkout_step,
  CASE WHEN json_type(payload, '$.ecommerce.items') = 'ARRAY' THEN CAST(json_array_length(payload, '$.ecommerce.items') AS INTEGER) END AS item_count
FROM enriched_history
