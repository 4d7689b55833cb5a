WITH p AS (SELECT DISTINCT ON (seq) * FROM datalayer_pushes ORDER BY seq),
c AS (SELECT *, COALESCE(last_value(CASE WHEN event = 'consent_update' THEN marketing_consent END IGNORE NULLS)
    OVER (PARTITION BY client_id, session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), false) AS consent,
  last_value(CASE WHEN event = 'user_login' AND "user".id IS NOT NULL THEN "user".id END IGNORE NULLS)
    OVER (PARTITION BY client_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS uid FROM p)
SELECT seq, client_id, session_id, ts, event, uid AS user_id, ecommerce FROM c
WHERE event IN ('add_to_cart', 'checkout', 'purchase') AND consent AND uid IS NOT NULL
