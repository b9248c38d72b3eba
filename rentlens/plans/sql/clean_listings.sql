SELECT addr, area, CAST({price:price} AS INTEGER) AS price, profile, source_url, item_pos, crawled_at
FROM listings_raw WHERE {price:price} BETWEEN 50 AND 40000
