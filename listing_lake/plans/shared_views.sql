-- Common table expressions that every query's SQL may refer to. They are written for plainness,
-- not speed: nearest points, for one, are found by trying every pair.

flat AS (
    SELECT *,
        CASE WHEN regexp_full_match(price, '[0-9]{1,12}') THEN nullif(price::BIGINT, 0) END AS price_n,
        CASE WHEN regexp_full_match(area, '[0-9]{1,12}') THEN nullif(area::BIGINT, 0) END AS area_n,
        price_n / area_n AS rate,
        coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS is_located,
        coalesce(list_contains(amenities, 'ELEVATOR'), false)::INT AS elevator,
        coalesce(regexp_matches(description, '(frente|vista) (para o|pro) mar|vista ao mar| mar '),
                 false)::INT AS oceanView
    FROM flat_listings
),
priced AS (SELECT * FROM flat WHERE rate IS NOT NULL),
snapshots AS (
    SELECT extracted_date, row_number() OVER (ORDER BY extracted_date) AS snapshot
    FROM (SELECT DISTINCT extracted_date FROM flat_listings)
),
presence AS (
    SELECT href, extracted_date, snapshot, min(price_n) AS price
    FROM flat JOIN snapshots USING (extracted_date)
    WHERE href IS NOT NULL
    GROUP BY ALL
),

records AS (
    SELECT *,
        listing.id AS listing_id,
        account.id AS account_id,
        link.href AS href,
        listing.address.city AS city,
        listing.address.neighborhood AS neighborhood,
        listing.address.point.lat AS lat,
        listing.address.point.lon AS lon,
        coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS is_located,
        [entry.businessType FOR entry IN listing.pricingInfos] AS businesses,
        listing.pricingInfos[list_position(businesses, 'SALE')].price AS sale_text,
        listing.pricingInfos[list_position(businesses, 'RENTAL')].price AS rent_text,
        listing.usableAreas[1] AS area_text,
        CASE WHEN regexp_full_match(sale_text, '[0-9]{1,12}') THEN nullif(sale_text::BIGINT, 0) END AS sale_price,
        CASE WHEN regexp_full_match(rent_text, '[0-9]{1,12}') THEN nullif(rent_text::BIGINT, 0) END AS rent,
        CASE WHEN regexp_full_match(area_text, '[0-9]{1,12}') THEN nullif(area_text::BIGINT, 0) END AS area
    FROM raw_listings
),
snapshot_ads AS (
    SELECT * FROM records WHERE listing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id, extracted_date ORDER BY record_id DESC) = 1
),
current_ads AS (
    SELECT * FROM records WHERE listing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY extracted_date DESC, record_id DESC) = 1
),

responses AS (
    SELECT *,
        CASE WHEN status = 200 THEN try_cast(body AS JSON) END AS document,
        CASE WHEN json_type(document, '$.search.result.listings') = 'ARRAY'
             THEN json_extract(document, '$.search.result.listings[*]') END AS listings
    FROM (SELECT DISTINCT * FROM search_pages)
),
result_pages AS (
    SELECT * FROM responses WHERE listings IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id, page_offset ORDER BY response_id DESC) = 1
),
results AS (
    SELECT search_id, page_offset, extracted_date, unnest(listings) AS element,
        (generate_subscripts(listings, 1) - 1)::INT AS position
    FROM result_pages
),

lines AS (
    SELECT *,
        regexp_replace(regexp_replace(line, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'), ',$', '') AS payload,
        try_cast(payload AS JSON) AS document,
        CASE WHEN json_type(document, '$.listing.usableAreas') = 'ARRAY'
             THEN json_array_length(document, '$.listing.usableAreas')::BIGINT ELSE 0 END AS n_areas
    FROM raw_lines
),

-- The processed rows of each of the three deliveries.
processed AS (
    SELECT origin,
        j ->> '$.link.href' AS href,
        j ->> '$.listing.title' AS title,
        j ->> '$.listing.description' AS description,
        j ->> '$.listing.address.street' AS street,
        j ->> '$.listing.address.streetNumber' AS streetNumber,
        j ->> '$.listing.address.neighborhood' AS neighborhood,
        j ->> '$.listing.address.city' AS city,
        j ->> '$.listing.address.state' AS state,
        coalesce(j ->> '$.listing.address.zipCode', j ->> '$.listing.address.zipcode') AS zipcode,
        try_cast(j ->> '$.listing.address.point.lat' AS DOUBLE) AS lat,
        try_cast(j ->> '$.listing.address.point.lon' AS DOUBLE) AS lon,
        j ->> '$.listing.pricingInfos[0].price' AS price,
        j ->> '$.listing.pricingInfos[0].monthlyCondoFee' AS monthlyCondoFee,
        j ->> '$.listing.pricingInfos[0].yearlyIptu' AS yearlyIptu,
        unnest(j ->> '$.listing.usableAreas[*]') AS area,
        try_cast(j ->> '$.listing.bedrooms[0]' AS BIGINT) AS bedrooms,
        try_cast(j ->> '$.listing.bathrooms[0]' AS BIGINT) AS bathrooms,
        try_cast(j ->> '$.listing.suites[0]' AS BIGINT) AS suites,
        try_cast(j ->> '$.listing.parkingSpaces[0]' AS BIGINT) AS parkingSpace,
        CASE WHEN json_type(j, '$.listing.amenities') = 'ARRAY'
             THEN j ->> '$.listing.amenities[*]' END AS amenities,
        extracted_date
    FROM (
        SELECT 'raw_lines' AS origin, document AS j, extracted_date FROM lines
        UNION ALL
        SELECT 'search_pages', element, extracted_date FROM results
    )
    UNION ALL BY NAME
    SELECT 'flat_listings' AS origin, * FROM flat_listings
),
nearest_beach AS (
    SELECT lat, lon, min(metres) AS metres, first(point_id ORDER BY metres, point_id) AS point_id,
        arg_min(metres, point_id) AS first_point_metres
    FROM (
        SELECT a.lat, a.lon, b.point_id,
            2 * 6367000 * asin(least(1, sqrt(abs(
                pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
                + cos(radians(a.lat)) * cos(radians(b.lat))
                * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))))) AS metres
        FROM (SELECT lat, lon FROM processed UNION SELECT lat, lon FROM records) a, beach_points b
        WHERE isfinite(a.lat) AND isfinite(a.lon)
    )
    GROUP BY lat, lon
),
curated AS (
    SELECT p.* EXCLUDE (extracted_date) REPLACE (nullif(neighborhood, '') AS neighborhood),
        coalesce(list_contains(amenities, 'ELEVATOR'), false)::INT AS elevator,
        coalesce(regexp_matches(description, '(frente|vista) (para o|pro) mar|vista ao mar| mar '),
                 false)::INT AS oceanView,
        coalesce(round(metres, 2), 0)::FLOAT AS dist_from_beach,
        extracted_date
    FROM processed p LEFT JOIN nearest_beach b ON p.lat = b.lat AND p.lon = b.lon
),

landmark_points AS (
    SELECT * FROM (
        SELECT list_id, (generate_subscripts(lats, 1) - 1)::INT AS position, kind,
            unnest(lats) AS lat, unnest(lons) AS lon
        FROM landmark_lists WHERE len(lats) = len(lons)
    )
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
),
locations AS (SELECT lat, lon, count(*) AS n_rows FROM flat WHERE is_located GROUP BY ALL),
landmark_distances AS (
    SELECT a.*, list_id, position, kind,
        2 * 6367000 * asin(least(1, sqrt(
            pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat))
            * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS metres
    FROM locations a, landmark_points b
),

object_parts AS (
    SELECT *, string_split(object_key, '/') AS parts, parts[1] AS root
    FROM lake_objects WHERE contains(object_key, '/')
),
-- Every root and month of 2023, with each key that lies directly in one of its snapshot folders.
scheduled_objects AS (
    SELECT r.root, day::DATE AS extracted_date, parts[2] AS layer, parts[4] AS name, size_bytes, modified_at
    FROM (SELECT DISTINCT root FROM object_parts) r
    CROSS JOIN generate_series(DATE '2023-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) months(day)
    LEFT JOIN object_parts o
        ON o.root = r.root AND len(parts) = 4 AND parts[3] = 'extracted_date=' || day::DATE
)
