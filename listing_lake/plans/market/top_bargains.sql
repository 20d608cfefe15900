WITH ads AS (
    SELECT *, sale_price / area AS rate,
        median(sale_price / area) OVER (PARTITION BY city, neighborhood) AS middle
    FROM snapshot_ads
    WHERE extracted_date = (SELECT max(extracted_date) FROM raw_listings) AND sale_price > 0 AND area > 0
)
SELECT city, neighborhood,
    (row_number() OVER (PARTITION BY city, neighborhood ORDER BY rate, listing_id))::INT AS bargain_rank,
    listing_id, sale_price AS price, area, rate / middle AS ratio_to_median
FROM ads
WHERE rate >= middle / 2
QUALIFY bargain_rank <= 5
