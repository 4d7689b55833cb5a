WITH p AS (SELECT DISTINCT ON (seq) * FROM datalayer_pushes ORDER BY seq),
r AS (SELECT client_id, session_id, CAST(row_number() OVER (PARTITION BY client_id, session_id ORDER BY seq DESC) AS INTEGER) AS rank,
  seq, event, ts FROM p)
SELECT * FROM r WHERE rank <= 5
