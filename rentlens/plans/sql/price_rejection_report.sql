WITH c AS (
  SELECT area, CASE WHEN price IS NULL THEN 'null_price' WHEN price = '面议' THEN 'negotiable'
    WHEN {price:price} IS NULL THEN 'unparseable' WHEN {price:price} < 50 THEN 'below'
    WHEN {price:price} > 40000 THEN 'above' ELSE 'valid' END AS k
  FROM listings_raw
)
SELECT area, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE k = 'null_price') AS BIGINT) AS null_price,
  CAST(count(*) FILTER (WHERE k = 'negotiable') AS BIGINT) AS negotiable,
  CAST(count(*) FILTER (WHERE k = 'unparseable') AS BIGINT) AS unparseable,
  CAST(count(*) FILTER (WHERE k = 'below') AS BIGINT) AS below,
  CAST(count(*) FILTER (WHERE k = 'above') AS BIGINT) AS above,
  CAST(count(*) FILTER (WHERE k = 'valid') AS BIGINT) AS valid
FROM c GROUP BY area
