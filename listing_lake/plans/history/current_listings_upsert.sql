SELECT listing_id, record_id, href, neighborhood, sale_price, first_date, extracted_date AS last_date,
    n_snapshots, extracted_date = (SELECT max(extracted_date) FROM raw_listings) AS active
FROM current_ads
JOIN (
    SELECT listing_id, min(extracted_date) AS first_date, count(*)::INT AS n_snapshots
    FROM snapshot_ads GROUP BY listing_id
) USING (listing_id)
