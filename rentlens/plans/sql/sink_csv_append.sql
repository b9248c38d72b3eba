SELECT NULLIF(addr, '') AS addr, NULLIF(area, '') AS area, NULLIF(price, '') AS price FROM listings_raw
UNION ALL
SELECT NULLIF(addr, '') AS addr, NULLIF(area, '') AS area, NULLIF(price, '') AS price FROM listings_raw
