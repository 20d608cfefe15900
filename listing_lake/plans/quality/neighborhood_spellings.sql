WITH pairs AS (
    SELECT city, neighborhood, count(*) AS n_rows,
        trim(regexp_replace(strip_accents(lower(city)), '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS folded_city,
        trim(regexp_replace(strip_accents(lower(neighborhood)), '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS folded
    FROM flat_listings
    GROUP BY city, neighborhood
),
places AS (
    SELECT folded_city, folded, first(neighborhood ORDER BY n DESC, neighborhood) AS canonical,
        count(*) AS n_spellings
    FROM (SELECT folded_city, folded, neighborhood, sum(n_rows) AS n FROM pairs GROUP BY ALL)
    WHERE folded_city != '' AND folded != ''
    GROUP BY ALL
)
SELECT city, neighborhood, n_rows, folded, canonical, n_spellings
FROM pairs JOIN places USING (folded_city, folded)
