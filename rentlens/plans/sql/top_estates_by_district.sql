WITH c AS (
  SELECT d.pos, d.area, l.addr, count(*) AS listings
  FROM (SELECT addr, area, {price:price} AS p FROM listings_raw) l
  JOIN districts d ON d.profile = 'card' AND d.area = l.area
  WHERE l.addr IS NOT NULL AND l.p BETWEEN 50 AND 40000
  GROUP BY d.pos, d.area, l.addr
), r AS (
  SELECT *, row_number() OVER (PARTITION BY pos ORDER BY listings DESC, addr ASC) AS rk FROM c
)
SELECT pos, area, CAST(rk AS INTEGER) AS rank, addr, CAST(listings AS BIGINT) AS listings FROM r WHERE rk <= 5
