WITH v AS (
  SELECT profile, area, {price:price} AS p FROM listings_raw
), s AS (
  SELECT profile, area, min(p) AS mn, max(p) AS mx, avg(p) AS av, quantile_disc(p, 0.5) AS md
  FROM v WHERE p BETWEEN 50 AND 40000 GROUP BY profile, area
)
SELECT d.profile, d.pos, d.area, CAST(s.mn AS INTEGER) AS min_price, CAST(s.mx AS INTEGER) AS max_price,
  CAST(s.av AS DOUBLE) AS mean_price, CAST(s.md AS DOUBLE) AS median_price
FROM districts d LEFT JOIN s ON s.area = d.area AND s.profile = d.profile
