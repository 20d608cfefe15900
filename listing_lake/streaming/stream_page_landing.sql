WITH sightings AS (
    SELECT *, element ->> '$.listing.id' AS listing_id, element ->> '$.link.href' AS href
    FROM (
        SELECT extracted_date, search_id, response_id, fetched_at, unnest(listings) AS element,
            (generate_subscripts(listings, 1) - 1)::INT AS position
        FROM responses
    )
)
SELECT extracted_date, listing_id, response_id, fetched_at, position, href,
    count(*) OVER ad AS n_sightings, count(DISTINCT search_id) OVER ad AS n_searches
FROM sightings
WHERE listing_id IS NOT NULL
WINDOW ad AS (PARTITION BY extracted_date, listing_id)
QUALIFY row_number() OVER (ad ORDER BY fetched_at, response_id, position) = 1
