WITH tries AS (
  SELECT url, min(fetched_at) AS first_tried, min(fetched_at) FILTER (WHERE status = 200) AS first_ok
  FROM responses GROUP BY url
)
SELECT url, first_tried, first_tried + INTERVAL 6 HOUR AS stalled_at, first_ok AS recovered_at
FROM tries
WHERE first_tried + INTERVAL 6 HOUR <= (SELECT max(fetched_at) FROM responses)
  AND (first_ok IS NULL OR first_ok > first_tried + INTERVAL 6 HOUR)
