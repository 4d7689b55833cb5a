WITH r AS (
  SELECT session_id, event_type,
    CASE WHEN json_type(payload, '$.ecommerce.checkout_step') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(payload, '$.ecommerce.checkout_step') AS INTEGER)
         WHEN json_type(payload, '$.ecommerce.checkout_step') = 'DOUBLE'
          AND TRY_CAST(json_extract_string(payload, '$.ecommerce.checkout_step') AS DOUBLE)
            = floor(TRY_CAST(json_extract_string(payload, '$.ecommerce.checkout_step') AS DOUBLE))
         THEN TRY_CAST(TRY_CAST(json_extract_string(payload, '$.ecommerce.checkout_step') AS DOUBLE) AS INTEGER) END AS step
  FROM enriched_history WHERE session_id IS NOT NULL AND event_type IN ('checkout', 'purchase')),
s AS (SELECT DISTINCT session_id, step FROM r WHERE event_type = 'checkout' AND step IS NOT NULL),
p AS (SELECT session_id, MAX(step) AS top, bool_or(event_type = 'purchase') AS bought FROM r GROUP BY session_id)
SELECT s.step AS checkout_step, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE p.top > s.step) AS reached_later_step,
  COUNT(*) FILTER (WHERE p.bought) AS purchased
FROM s JOIN p USING (session_id) GROUP BY s.step
