SELECT d.pos, d.area, CAST(count(l.area) AS BIGINT) AS listings
FROM districts d
LEFT JOIN (SELECT area FROM listings_raw WHERE {price:price} BETWEEN 50 AND 40000) l ON l.area = d.area
WHERE d.profile = 'card'
GROUP BY d.pos, d.area
