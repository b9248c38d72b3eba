SELECT p.url, p.slug, d.area
FROM (SELECT url, min(slug) AS slug FROM responses WHERE profile = 'card' AND status = 200 GROUP BY url) p
LEFT JOIN districts d ON d.profile = 'card' AND d.slug = p.slug
