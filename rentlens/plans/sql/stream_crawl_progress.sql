WITH f AS (
  SELECT d.profile, d.pos,
    CASE WHEN d.profile = 'list'
      THEN 'https://hire.rent-list.example/web/search_hire.html?h=&ca=5920' || d.slug || '&r=&s=&page=' || CAST(g.n AS VARCHAR)
      ELSE 'https://zufang.rent-card.example/zufang/' || d.slug || '/pg' || CAST(g.n AS VARCHAR) || '/' END AS url
  FROM districts d, LATERAL generate_series(1, d.n_pages) AS g(n)
  WHERE d.n_pages >= 1
), u AS (
  SELECT url, count(*) AS attempts, max(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS ok FROM responses GROUP BY url
), p AS (
  SELECT f.profile, f.pos, sum(coalesce(u.ok, 0)) AS fetched, sum(coalesce(u.attempts, 0)) AS attempts
  FROM f LEFT JOIN u ON u.url = f.url GROUP BY f.profile, f.pos
)
SELECT d.profile, d.pos, d.area, d.n_pages, CAST(coalesce(p.fetched, 0) AS BIGINT) AS fetched,
  CAST(d.n_pages - coalesce(p.fetched, 0) AS BIGINT) AS pending, CAST(coalesce(p.attempts, 0) AS BIGINT) AS attempts
FROM districts d LEFT JOIN p ON p.profile = d.profile AND p.pos = d.pos
