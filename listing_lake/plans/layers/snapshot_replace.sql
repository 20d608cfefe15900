WITH rerun AS (SELECT max(extracted_date) AS day FROM raw_listings),
layer AS (
    SELECT extracted_date, neighborhood, href FROM flat_listings
    WHERE extracted_date IS DISTINCT FROM (FROM rerun)
    UNION ALL
    SELECT extracted_date, neighborhood, href FROM records, unnest(listing.usableAreas)
    WHERE extracted_date = (FROM rerun)
)
SELECT extracted_date, nullif(neighborhood, '') AS neighborhood, count(*) AS n_rows,
    count(DISTINCT href) AS n_hrefs
FROM layer
GROUP BY 1, 2
