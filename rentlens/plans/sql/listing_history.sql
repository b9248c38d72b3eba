WITH seen AS (
  SELECT DISTINCT profile, area, addr, price,
    CAST(date_trunc('month', timezone('UTC', crawled_at)) AS DATE) AS month
  FROM listings_raw
), runs AS (
  SELECT profile, month, row_number() OVER (PARTITION BY profile ORDER BY month) AS n
  FROM (SELECT DISTINCT profile, month FROM seen)
), numbered AS (
  SELECT s.*, r.n, r.n - row_number() OVER (PARTITION BY s.profile, area, addr, price ORDER BY r.n) AS island
  FROM seen s JOIN runs r ON r.profile = s.profile AND r.month = s.month
), stays AS (
  SELECT profile, area, addr, price, min(month) AS valid_from, max(n) AS last_run
  FROM numbered GROUP BY profile, area, addr, price, island
)
SELECT s.profile, area, addr, price, valid_from, r.month AS valid_to
FROM stays s LEFT JOIN runs r ON r.profile = s.profile AND r.n = s.last_run + 1
