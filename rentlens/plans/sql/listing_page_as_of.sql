WITH fetches AS (
  SELECT url, fetched_at, max(attempt) AS attempt FROM responses WHERE status = 200 GROUP BY url, fetched_at
)
SELECT l.addr, l.area, l.price, l.profile, l.source_url, l.item_pos, l.crawled_at, f.attempt, f.fetched_at
FROM listings_raw l ASOF LEFT JOIN fetches f ON f.url = l.source_url AND l.crawled_at >= f.fetched_at
