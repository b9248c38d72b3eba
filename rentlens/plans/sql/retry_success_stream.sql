WITH fetches AS (SELECT DISTINCT url, attempt, profile, status, fetched_at FROM responses),
matched AS (
  SELECT f.*, s.attempt AS ok_attempt, s.fetched_at AS ok_at,
    row_number() OVER (PARTITION BY f.url, f.attempt ORDER BY s.fetched_at, s.attempt) AS place
  FROM fetches f LEFT JOIN fetches s
    ON s.url = f.url AND s.status = 200 AND s.fetched_at > f.fetched_at AND s.fetched_at <= f.fetched_at + INTERVAL 1 HOUR
  WHERE f.status IS DISTINCT FROM 200
)
SELECT url, attempt, profile, status, fetched_at AS failed_at, ok_attempt, ok_at,
  (epoch_us(ok_at) - epoch_us(fetched_at)) / 1e6 AS waited_s
FROM matched WHERE place = 1
