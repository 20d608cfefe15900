WITH used AS (
    SELECT * FROM priced
    WHERE city IS NOT NULL AND neighborhood IS NOT NULL AND bedrooms IS NOT NULL AND amenities IS NOT NULL
),
judged AS (
    SELECT used.*, amenity, list_contains(amenities, amenity) AS has_it
    FROM used, (SELECT DISTINCT unnest(list_distinct(amenities)) AS amenity FROM used)
),
strata AS (
    SELECT amenity, count(*) FILTER (has_it) AS n_with, count(*) FILTER (NOT has_it) AS n_without,
        exp(avg(ln(rate)) FILTER (has_it) - avg(ln(rate)) FILTER (NOT has_it)) AS ratio
    FROM judged
    GROUP BY amenity, extracted_date, city, neighborhood, bedrooms
)
SELECT amenity, count(*) AS n_strata, sum(n_with)::BIGINT AS n_with,
    sum(n_without)::BIGINT AS n_without, median(ratio) AS premium
FROM strata
WHERE ratio IS NOT NULL
GROUP BY amenity
