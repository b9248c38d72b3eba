WITH v AS (
  SELECT area, {price:price} AS p FROM listings_raw
), s AS (
  SELECT area, min(p) AS mn, max(p) AS mx, avg(p) AS av, quantile_disc(p, 0.5) AS md
  FROM v WHERE p BETWEEN 50 AND 40000 GROUP BY area
), w AS (
  SELECT d.pos, s.mn, s.mx, s.av, s.md FROM districts d LEFT JOIN s ON s.area = d.area WHERE d.profile = 'card'
)
SELECT 0 AS stat_pos, 'min' AS stat, list(CAST(mn AS DOUBLE) ORDER BY pos) AS "values" FROM w
UNION ALL SELECT 1, 'max', list(CAST(mx AS DOUBLE) ORDER BY pos) FROM w
UNION ALL SELECT 2, 'mean', list(CAST(av AS DOUBLE) ORDER BY pos) FROM w
UNION ALL SELECT 3, 'median', list(CAST(md AS DOUBLE) ORDER BY pos) FROM w
