WITH valid AS (
  SELECT profile, area, addr, crawled_at, p, CAST(date_trunc('month', timezone('UTC', crawled_at)) AS DATE) AS month
  FROM (SELECT *, {price:price} AS p FROM listings_raw) WHERE p BETWEEN 50 AND 40000
)
SELECT v.profile, d.pos, v.area, month, CAST(count(*) AS BIGINT) AS listings, CAST(min(p) AS INTEGER) AS min_price,
  CAST(max(p) AS INTEGER) AS max_price, CAST(avg(p) AS DOUBLE) AS mean_price, CAST(quantile_disc(p, 0.5) AS DOUBLE) AS median_price
FROM valid v JOIN districts d ON d.profile = v.profile AND d.area = v.area
GROUP BY GROUPING SETS ((v.profile, d.pos, v.area, month), (v.profile, d.pos, v.area))
UNION ALL
SELECT v.profile, NULL, NULL, month, CAST(count(*) AS BIGINT) AS listings, CAST(min(p) AS INTEGER) AS min_price,
  CAST(max(p) AS INTEGER) AS max_price, CAST(avg(p) AS DOUBLE) AS mean_price, CAST(quantile_disc(p, 0.5) AS DOUBLE) AS median_price
FROM valid v SEMI JOIN districts d ON d.profile = v.profile AND d.area = v.area
GROUP BY GROUPING SETS ((v.profile, month), (v.profile), (month), ())
HAVING count(*) > 0
