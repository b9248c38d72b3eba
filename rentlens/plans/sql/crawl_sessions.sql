WITH fetches AS (
  SELECT profile, status, fetched_at,
    fetched_at - lag(fetched_at) OVER (PARTITION BY profile ORDER BY fetched_at) > INTERVAL 30 MINUTE AS gap
  FROM (SELECT DISTINCT url, attempt, profile, status, fetched_at FROM responses)
), numbered AS (
  SELECT *, 1 + count(*) FILTER (WHERE gap) OVER (PARTITION BY profile ORDER BY fetched_at) AS session FROM fetches
)
SELECT profile, session, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
  count(*) AS fetches, count(*) FILTER (WHERE status = 200) AS ok
FROM numbered GROUP BY profile, session
