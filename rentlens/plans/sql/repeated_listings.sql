SELECT addr, area, price, profile, source_url, item_pos, crawled_at, CAST(count(*) AS BIGINT) AS copies
FROM listings_raw GROUP BY ALL HAVING count(*) > 1
