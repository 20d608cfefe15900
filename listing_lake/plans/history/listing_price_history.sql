WITH marked AS (
    SELECT listing_id, extracted_date, sale_price,
        row_number() OVER ad = 1 OR sale_price IS DISTINCT FROM lag(sale_price) OVER ad AS starts
    FROM snapshot_ads
    WINDOW ad AS (PARTITION BY listing_id ORDER BY extracted_date)
),
versioned AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY listing_id ORDER BY extracted_date))::INT AS version
    FROM marked
)
SELECT listing_id, version, sale_price, min(extracted_date) AS valid_from,
    lead(min(extracted_date)) OVER (PARTITION BY listing_id ORDER BY version) AS valid_to,
    max(extracted_date) AS last_seen, count(*)::INT AS n_snapshots
FROM versioned
GROUP BY listing_id, version, sale_price
