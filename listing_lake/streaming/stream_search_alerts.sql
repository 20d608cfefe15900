WITH firsts AS (
    SELECT * FROM records WHERE listing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY extracted_date, record_id) = 1
)
SELECT search_id, f.extracted_date, count(*) AS n_new, min(listing_id) AS first_listing_id
FROM searches s JOIN firsts f ON f.extracted_date > s.extracted_date
WHERE (coalesce(s.city, '') = '' OR s.city = f.city)
    AND (coalesce(s.neighborhood, '') = '' OR s.neighborhood = f.neighborhood)
    AND (coalesce(business, '') = '' OR list_contains(businesses, business))
GROUP BY ALL
