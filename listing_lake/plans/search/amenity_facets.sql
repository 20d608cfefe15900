WITH offered AS (
    SELECT extracted_date, city, n_all, unnest(list_distinct(listing.amenities)) AS amenity
    FROM (SELECT *, count(*) OVER (PARTITION BY extracted_date, city) AS n_all FROM snapshot_ads)
)
SELECT extracted_date, city, amenity, count(*) AS n_ads, count(*) / n_all AS share,
    (row_number() OVER (PARTITION BY extracted_date, city ORDER BY count(*) DESC, amenity))::INT AS facet_rank
FROM offered
GROUP BY extracted_date, city, amenity, n_all
