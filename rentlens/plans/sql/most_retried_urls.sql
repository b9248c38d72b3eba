WITH a AS (
  SELECT DISTINCT url, attempt, status FROM responses
), u AS (
  SELECT url, count(*) AS attempts, count(*) FILTER (WHERE status = 200) AS ok_attempts,
    min(attempt) FILTER (WHERE status = 200) AS first_ok
  FROM a GROUP BY url
)
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, url ASC) AS INTEGER) AS rank, url,
  CAST(attempts AS BIGINT) AS attempts, CAST(ok_attempts AS BIGINT) AS ok_attempts,
  CAST(first_ok AS INTEGER) AS first_ok
FROM u ORDER BY attempts DESC, url ASC LIMIT 20
