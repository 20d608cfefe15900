SELECT record_id, extracted_date, listing_id, href, sale_price,
    count(*) OVER copies AS n_copies, count(DISTINCT sale_price) OVER copies AS n_prices
FROM records
WINDOW copies AS (PARTITION BY extracted_date, listing_id, if(listing_id IS NULL, record_id, NULL))
QUALIFY record_id = max(record_id) OVER copies
