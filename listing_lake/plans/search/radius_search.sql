WITH pairs AS (
    SELECT search_id, listing_id, radius_m,
        round(2 * 6367000 * asin(least(1, sqrt(
            pow(sin((radians(lat) - radians(point_lat)) / 2), 2)
            + cos(radians(point_lat)) * cos(radians(lat))
            * pow(sin((radians(lon) - radians(point_lon)) / 2), 2)))), 2) AS distance_m
    FROM searches, current_ads
    WHERE is_located AND abs(point_lat) <= 90 AND abs(point_lon) <= 180
        AND isfinite(radius_m) AND radius_m > 0
)
SELECT search_id,
    (row_number() OVER (PARTITION BY search_id ORDER BY distance_m, listing_id))::INT AS result_rank,
    listing_id, distance_m, count(*) OVER (PARTITION BY search_id) AS n_matches
FROM pairs
WHERE distance_m <= radius_m
QUALIFY result_rank <= 20
