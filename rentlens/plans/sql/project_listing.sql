SELECT addr, area, price FROM listings_raw
