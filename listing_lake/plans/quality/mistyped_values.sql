WITH declared AS (
    SELECT declared_type, promised, unnest(paths) AS path
    FROM (VALUES
        ('struct', 'object', ['link', 'listing', 'listing.address', 'listing.address.point',
                              'listing.pricingInfos[]']),
        ('array', 'array', ['listing.pricingInfos', 'listing.usableAreas', 'listing.bedrooms',
                            'listing.bathrooms', 'listing.suites', 'listing.parkingSpaces',
                            'listing.amenities']),
        ('bigint', 'number', ['listing.bedrooms[]', 'listing.bathrooms[]', 'listing.suites[]',
                              'listing.parkingSpaces[]']),
        ('double', 'number', ['listing.address.point.lat', 'listing.address.point.lon']),
        ('string', 'string', ['link.href', 'listing.title', 'listing.description',
                              'listing.address.street', 'listing.address.streetNumber',
                              'listing.address.neighborhood', 'listing.address.city',
                              'listing.address.state', 'listing.address.zipCode',
                              'listing.address.zipcode', 'listing.pricingInfos[].price',
                              'listing.pricingInfos[].monthlyCondoFee',
                              'listing.pricingInfos[].yearlyIptu', 'listing.usableAreas[]',
                              'listing.amenities[]'])
    ) types(declared_type, promised, paths)
),
found AS (
    SELECT extracted_date, line_id, node.atom ->> '$' AS text,
        regexp_replace(substr(node.fullkey, 3), '\[[0-9]+\]', '[]', 'g') AS path,
        CASE WHEN node.type = 'VARCHAR' THEN 'string'
             WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             ELSE lower(node.type) END AS json_type
    FROM (SELECT * FROM lines WHERE json_type(document) = 'OBJECT'), json_tree(document) node
    WHERE node.type != 'NULL'
),
judged AS (
    SELECT *,
        CASE declared_type
            WHEN 'string' THEN false
            WHEN 'double' THEN try_cast(text AS DOUBLE) IS NULL
            WHEN 'bigint' THEN try_cast(text AS BIGINT) IS NULL
                               OR NOT regexp_full_match(trim(text), '[+-]?[0-9]+')
            ELSE json_type != promised END AS is_lost
    FROM found JOIN declared USING (path)
)
SELECT extracted_date, path, declared_type, json_type,
    count(*) FILTER (NOT is_lost) AS n_converted,
    count(*) FILTER (is_lost) AS n_lost,
    coalesce(min(line_id) FILTER (is_lost), min(line_id)) AS line_id
FROM judged
WHERE is_lost OR json_type != promised
GROUP BY 1, 2, 3, 4
