SELECT d.pos, d.slug, CAST(g.n AS INTEGER) AS page_no,
  'https://zufang.rent-card.example/zufang/' || d.slug || '/pg' || CAST(g.n AS VARCHAR) || '/' AS url
FROM districts d, LATERAL generate_series(1, d.n_pages) AS g(n)
WHERE d.profile = 'card' AND d.n_pages >= 1
