WITH valid AS (
  SELECT profile, area, addr, crawled_at, p, CAST(date_trunc('month', timezone('UTC', crawled_at)) AS DATE) AS month
  FROM (SELECT *, {price:price} AS p FROM listings_raw) WHERE p BETWEEN 50 AND 40000
), medians AS (
  SELECT d.profile, d.pos, d.area, addr, month, quantile_disc(p, 0.5) AS median_price
  FROM valid v JOIN districts d ON d.profile = v.profile AND d.area = v.area WHERE addr IS NOT NULL GROUP BY ALL
), months AS (
  SELECT profile, pos, area, month, lag(month) OVER (PARTITION BY profile, pos ORDER BY month) AS previous
  FROM (SELECT DISTINCT profile, pos, area, month FROM medians)
), steps AS (
  SELECT t.profile, t.pos, t.area, t.month, count(b.addr) AS estates, coalesce(avg(ln(a.median_price / b.median_price)), 0) AS step
  FROM months t JOIN medians a ON a.profile = t.profile AND a.pos = t.pos AND a.month = t.month
  LEFT JOIN medians b ON b.profile = t.profile AND b.pos = t.pos AND b.month = t.previous AND b.addr = a.addr
  GROUP BY ALL
)
SELECT profile, pos, area, month, estates, 100 * exp(sum(step) OVER (PARTITION BY profile, pos ORDER BY month)) AS rent_index
FROM steps
