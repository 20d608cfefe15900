WITH curated_rows AS (
    SELECT nullif(neighborhood, '') AS neighborhood, lat, lon,
        coalesce(list_contains(listing.amenities, 'ELEVATOR'), false) AS elevator,
        coalesce(regexp_matches(listing.description,
                                '(frente|vista) (para o|pro) mar|vista ao mar| mar '), false) AS ocean_view
    FROM records, unnest(listing.usableAreas)
)
SELECT neighborhood, count(*) AS n_rows,
    count(*) FILTER (elevator) AS n_elevator,
    count(*) FILTER (ocean_view) AS n_ocean_view,
    count(*) FILTER (elevator OR ocean_view) AS n_either,
    round(min(metres), 2) AS min_dist
FROM curated_rows LEFT JOIN nearest_beach USING (lat, lon)
GROUP BY neighborhood
