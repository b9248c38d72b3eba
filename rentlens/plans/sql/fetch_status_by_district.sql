SELECT d.profile, d.pos, d.area, r.status, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(DISTINCT r.url) AS BIGINT) AS urls
FROM responses r JOIN districts d ON d.profile = r.profile AND d.slug = r.slug
GROUP BY d.profile, d.pos, d.area, r.status
