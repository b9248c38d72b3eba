SELECT d.pos, d.area, l.addr, CAST(count(*) AS BIGINT) AS listings,
  CAST(min(l.p) AS INTEGER) AS min_price, CAST(max(l.p) AS INTEGER) AS max_price,
  CAST(avg(l.p) AS DOUBLE) AS mean_price, CAST(quantile_disc(l.p, 0.5) AS DOUBLE) AS median_price
FROM (SELECT addr, area, {price:price} AS p FROM listings_raw) l
JOIN districts d ON d.profile = 'card' AND d.area = l.area
WHERE l.addr IS NOT NULL AND l.p BETWEEN 50 AND 40000
GROUP BY d.pos, d.area, l.addr
