SELECT d.pos, d.slug, CAST(g.n AS INTEGER) AS page_no,
  'https://hire.rent-list.example/web/search_hire.html?h=&ca=5920' || d.slug || '&r=&s=&page=' || CAST(g.n AS VARCHAR) AS url
FROM districts d, LATERAL generate_series(1, d.n_pages) AS g(n)
WHERE d.profile = 'list' AND d.n_pages >= 1
