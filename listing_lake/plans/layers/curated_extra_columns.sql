-- Only an integer, bare or quoted, stands for both a number and a text.
WITH found AS (
    SELECT extracted_date, document ->> '$.link.href' AS href, document -> '$.listing' AS ad,
        ad -> '$.energyRating.label' AS rating, ad -> '$.unitTypes' AS kinds,
        try_cast(ad ->> '$.address.point.lat' AS DOUBLE) AS lat,
        try_cast(ad ->> '$.address.point.lon' AS DOUBLE) AS lon
    FROM lines
)
SELECT href, extracted_date,
    nullif(ad ->> '$.address.neighborhood', '') AS neighborhood,
    unnest(ad ->> '$.usableAreas[*]') AS area,
    CASE WHEN json_type(rating) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN rating ->> '$' END AS energy_label,
    CASE WHEN regexp_full_match(ad ->> '$.unitFloor', '-?[0-9]+')
         THEN try_cast(ad ->> '$.unitFloor' AS BIGINT) END AS unit_floor,
    CASE WHEN json_type(kinds) = 'ARRAY' THEN [
        CASE WHEN json_type(kind) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN kind ->> '$' END
        FOR kind IN json_extract(kinds, '$[*]')] END AS unit_types,
    coalesce(list_contains(ad ->> '$.amenities[*]', 'ELEVATOR'), false)::INT AS elevator,
    coalesce(regexp_matches(ad ->> '$.description', '(frente|vista) (para o|pro) mar|vista ao mar| mar '),
             false)::INT AS oceanView,
    coalesce(round(metres, 2), 0)::FLOAT AS dist_from_beach
FROM found LEFT JOIN nearest_beach USING (lat, lon)
