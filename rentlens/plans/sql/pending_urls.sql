WITH f AS (
  SELECT d.profile, d.slug, CAST(g.n AS INTEGER) AS page_no,
    CASE WHEN d.profile = 'list'
      THEN 'https://hire.rent-list.example/web/search_hire.html?h=&ca=5920' || d.slug || '&r=&s=&page=' || CAST(g.n AS VARCHAR)
      ELSE 'https://zufang.rent-card.example/zufang/' || d.slug || '/pg' || CAST(g.n AS VARCHAR) || '/' END AS url
  FROM districts d, LATERAL generate_series(1, d.n_pages) AS g(n)
  WHERE d.n_pages >= 1
)
SELECT profile, slug, page_no, url FROM f
WHERE NOT EXISTS (SELECT 1 FROM responses r WHERE r.url = f.url AND r.status = 200)
