SELECT d.pos, d.area, CAST(floor(l.p / 1000) * 1000 AS INTEGER) AS band_lo, CAST(count(*) AS BIGINT) AS listings
FROM (SELECT area, {price:price} AS p FROM listings_raw) l
JOIN districts d ON d.profile = 'card' AND d.area = l.area
WHERE l.p BETWEEN 50 AND 40000
GROUP BY ALL
