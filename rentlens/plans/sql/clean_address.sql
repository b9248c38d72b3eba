SELECT addr, trim(substr(addr, 2), '[]' || chr(10) || chr(9) || chr(13) || ' ') AS clean FROM listings_raw
