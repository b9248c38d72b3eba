SELECT area, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE {price:price} BETWEEN 50 AND 40000) AS BIGINT) AS valid_rows
FROM listings_raw
WHERE area IS NULL OR area NOT IN (SELECT area FROM districts)
GROUP BY area
