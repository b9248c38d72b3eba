SELECT url, CAST(min(attempt) AS INTEGER) AS attempt, arg_min(body, attempt) AS body
FROM responses WHERE status = 200 GROUP BY url
