WITH u AS (SELECT CAST(received_at AS DATE) AS day, url, COUNT(*) AS n FROM hit_log
  WHERE split_part(url, '?', 1) = '/collect-pixel' GROUP BY ALL)
SELECT day, SUM(n) AS requests, COUNT(*) AS distinct_urls, SUM(n - 1) AS repeats,
  CAST(SUM(n - 1) AS DOUBLE) / SUM(n) AS repeat_share
FROM u GROUP BY day
