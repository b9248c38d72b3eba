SELECT addr, area, price, profile, source_url, item_pos, crawled_at
FROM listings_raw WHERE price <> '面议'
