SELECT addr, area, price, profile FROM listings_raw WHERE profile = 'card'
UNION ALL
SELECT addr, area, price, profile FROM listings_raw WHERE profile = 'list'
