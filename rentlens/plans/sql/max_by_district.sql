SELECT area, CAST(max(p) AS INTEGER) AS max_price
FROM (SELECT area, {price:price} AS p FROM listings_raw) t
WHERE area IS NOT NULL AND p BETWEEN 50 AND 40000 GROUP BY area
