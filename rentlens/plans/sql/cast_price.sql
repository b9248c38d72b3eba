SELECT price, CAST({price:price} AS INTEGER) AS price_int FROM listings_raw
