WITH offered AS (
    SELECT *, count(*) OVER (PARTITION BY amenity) AS n, count(DISTINCT listing_id) OVER () AS n_all
    FROM (SELECT listing_id, unnest(list_distinct(listing.amenities)) AS amenity FROM current_ads)
)
SELECT a.amenity AS amenity_a, b.amenity AS amenity_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
    count(*) / a.n_all AS support, count(*) / a.n AS confidence, count(*) * a.n_all / (a.n * b.n) AS lift
FROM offered a JOIN offered b ON a.listing_id = b.listing_id AND a.amenity < b.amenity
GROUP BY a.amenity, b.amenity, a.n, b.n, a.n_all
