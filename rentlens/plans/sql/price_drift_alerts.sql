WITH valid AS (
  SELECT profile, area, addr, crawled_at, p, CAST(date_trunc('month', timezone('UTC', crawled_at)) AS DATE) AS month
  FROM (SELECT *, {price:price} AS p FROM listings_raw) WHERE p BETWEEN 50 AND 40000
), medians AS (
  SELECT d.profile, d.pos, d.area, month, CAST(quantile_disc(p, 0.5) AS DOUBLE) AS median_price
  FROM valid v JOIN districts d ON d.profile = v.profile AND d.area = v.area GROUP BY ALL
)
SELECT m.profile, m.pos, m.area, m.month, m.median_price,
  min(e.median_price) AS earlier_min, max(e.median_price) AS earlier_max, count(*) AS earlier_months
FROM medians m JOIN medians e ON e.profile = m.profile AND e.pos = m.pos AND e.month < m.month
GROUP BY ALL
HAVING m.median_price < min(e.median_price) OR m.median_price > max(e.median_price)
