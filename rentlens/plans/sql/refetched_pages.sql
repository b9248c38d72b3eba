SELECT url, CAST(count(DISTINCT attempt) AS BIGINT) AS ok_fetches,
  CAST(count(DISTINCT body) AS BIGINT) AS distinct_bodies,
  CAST(min(attempt) AS INTEGER) AS first_ok, CAST(max(attempt) AS INTEGER) AS last_ok
FROM responses WHERE status = 200 GROUP BY url HAVING count(DISTINCT attempt) >= 2
