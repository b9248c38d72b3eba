SELECT profile, CAST(first_ok AS INTEGER) AS first_ok, CAST(count(*) AS BIGINT) AS urls
FROM (SELECT url, min(profile) AS profile, min(attempt) FILTER (WHERE status = 200) AS first_ok
      FROM responses GROUP BY url) u
GROUP BY profile, first_ok
