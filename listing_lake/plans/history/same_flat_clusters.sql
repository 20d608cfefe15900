WITH RECURSIVE links AS (
    SELECT listing_id, [media.url] AS shared
    FROM (SELECT listing_id, unnest(medias) AS media FROM current_ads)
    WHERE media.type = 'IMAGE' AND media.url != ''
    UNION
    SELECT listing_id,
        [city, listing.address.street, listing.address.streetNumber, listing.unitFloor::VARCHAR, area_text]
    FROM current_ads
    WHERE city != '' AND listing.address.street != '' AND listing.address.streetNumber != ''
        AND listing.unitFloor IS NOT NULL AND area_text != ''
),
edges AS (SELECT DISTINCT a.listing_id AS one, b.listing_id AS other FROM links a JOIN links b USING (shared)),
reach AS (
    SELECT listing_id, listing_id AS reached FROM current_ads
    UNION
    SELECT listing_id, other FROM reach JOIN edges ON one = reached
)
SELECT r.listing_id, min(reached) AS cluster_id, count(*) AS cluster_size,
    count(DISTINCT account_id) AS n_advertisers
FROM reach r JOIN current_ads a ON a.listing_id = reached
GROUP BY r.listing_id
