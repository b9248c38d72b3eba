WITH v AS (
  SELECT area, {price:price} AS p FROM listings_raw
), s AS (
  SELECT area, min(p) AS mn, max(p) AS mx, avg(p) AS av, quantile_disc(p, 0.5) AS md
  FROM v WHERE p BETWEEN 50 AND 40000 GROUP BY area
), w AS (
  SELECT d.pos, d.area, s.mn, s.mx, s.av, s.md FROM districts d LEFT JOIN s ON s.area = d.area WHERE d.profile = 'card'
)
SELECT pos, area, 0 AS stat_pos, '最小值' AS stat, CAST(mn AS DOUBLE) AS value FROM w
UNION ALL SELECT pos, area, 1, '最大值', CAST(mx AS DOUBLE) FROM w
UNION ALL SELECT pos, area, 2, '平均值', CAST(av AS DOUBLE) FROM w
UNION ALL SELECT pos, area, 3, '中位数', CAST(md AS DOUBLE) FROM w
