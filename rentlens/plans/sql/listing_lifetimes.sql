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
  SELECT profile, area, addr, price, min(n) AS first_run, max(n) AS last_run
  FROM numbered GROUP BY profile, area, addr, price, island
), lengths AS (
  SELECT d.profile, d.pos, d.area, last_run - first_run + 1 AS runs,
    count(*) FILTER (WHERE last_run < t.last) AS ended, count(*) FILTER (WHERE last_run = t.last) AS still_open
  FROM stays s JOIN districts d ON d.profile = s.profile AND d.area = s.area
  JOIN (SELECT profile, max(n) AS last FROM runs GROUP BY profile) t ON t.profile = s.profile
  GROUP BY ALL
), risks AS (
  SELECT *, CAST(sum(ended + still_open) OVER (PARTITION BY profile, pos ORDER BY runs DESC) AS BIGINT) AS at_risk
  FROM lengths
)
SELECT a.profile, a.pos, a.area, a.runs, a.at_risk, a.ended, a.still_open,
  product(1 - b.ended / b.at_risk) AS staying
FROM risks a JOIN risks b ON b.profile = a.profile AND b.pos = a.pos AND b.runs <= a.runs
GROUP BY ALL
