SELECT listing_id, extracted_date, lag(extracted_date) OVER ad AS previous_date,
    lag(sale_price) OVER ad AS old_price, sale_price AS new_price,
    sale_price / lag(sale_price) OVER ad AS ratio,
    sale_price < min(sale_price) OVER (ad ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_new_low
FROM snapshot_ads
WHERE sale_price IS NOT NULL
WINDOW ad AS (PARTITION BY listing_id ORDER BY extracted_date)
QUALIFY old_price != new_price
