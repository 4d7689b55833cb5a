WITH p AS (SELECT DISTINCT ON (seq) * FROM datalayer_pushes ORDER BY seq)
SELECT CAST(ts AS DATE) AS day,
  CASE WHEN marketing_consent THEN 'granted' WHEN NOT marketing_consent THEN 'declined' ELSE 'unknown' END AS decision,
  COUNT(*) AS pushes, COUNT(DISTINCT client_id) AS clients, COUNT(DISTINCT (client_id, session_id)) AS page_loads
FROM p WHERE event = 'consent_update' GROUP BY ALL
