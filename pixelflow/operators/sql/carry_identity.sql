WITH p AS (SELECT DISTINCT ON (seq) * FROM datalayer_pushes ORDER BY seq),
l AS (SELECT *, last_value(CASE WHEN event = 'user_login' AND "user".id IS NOT NULL THEN seq END IGNORE NULLS)
    OVER (PARTITION BY client_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS login_seq FROM p)
SELECT l.seq, l.client_id, l.session_id, l.event, s."user".id AS user_id, s."user".email AS user_email
FROM l LEFT JOIN p s ON s.seq = l.login_seq
