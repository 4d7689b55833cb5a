WITH p AS (SELECT DISTINCT ON (seq) * FROM datalayer_pushes ORDER BY seq)
SELECT seq, client_id, session_id, event,
  COALESCE(last_value(CASE WHEN event = 'consent_update' THEN marketing_consent END IGNORE NULLS)
    OVER (PARTITION BY client_id, session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), false) AS consent
FROM p
