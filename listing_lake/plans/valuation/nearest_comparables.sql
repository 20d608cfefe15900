WITH ads AS (
    SELECT listing_id, lat, lon, area, sale_price / area AS rate, listing.bedrooms[1] AS bedrooms
    FROM current_ads WHERE is_located AND sale_price > 0 AND area > 0
),
pairs AS (
    SELECT a.listing_id, b.listing_id AS comparable_id, a.rate / b.rate AS rate_ratio,
        round(2 * 6367000 * asin(least(1, sqrt(
            pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat))
            * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))), 2) AS distance_m
    FROM ads a JOIN ads b USING (bedrooms)
    WHERE a.listing_id != b.listing_id AND 5 * abs(a.area - b.area) <= a.area
)
SELECT listing_id,
    (row_number() OVER (PARTITION BY listing_id ORDER BY distance_m, comparable_id))::INT AS comparable_rank,
    comparable_id, distance_m, rate_ratio
FROM pairs
WHERE distance_m <= 1000
QUALIFY comparable_rank <= 5
