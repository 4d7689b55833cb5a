WITH p AS (SELECT DISTINCT ON (seq) * FROM datalayer_pushes ORDER BY seq)
SELECT client_id, "user".id AS user_id, COUNT(*) AS logins, COUNT(DISTINCT session_id) AS page_loads,
  MIN(ts) AS first_login, MAX(ts) AS last_login
FROM p WHERE event = 'user_login' AND "user".id IS NOT NULL GROUP BY ALL
