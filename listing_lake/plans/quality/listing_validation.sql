SELECT record_id, rule, extracted_date
FROM (
    SELECT record_id, extracted_date, unnest([
        if(coalesce(listing_id, '') = '', 'no_id', NULL),
        if(coalesce(href, '') = '', 'no_href', NULL),
        if(coalesce(neighborhood, '') = '', 'no_neighborhood', NULL),
        if(list_bool_and([coalesce(regexp_full_match(text, '[0-9]{1,12}') AND trim(text, '0') != '', false)
                          FOR text IN listing.usableAreas]), NULL, 'bad_area'),
        if(regexp_full_match(listing.pricingInfos[1].price, '[0-9]{1,12}')
           AND trim(listing.pricingInfos[1].price, '0') != '', NULL, 'bad_price'),
        if(is_located AND NOT (lat = 0 AND lon = 0), NULL, 'bad_point'),
        if(list_bool_or([n < 0 OR n > 20 FOR n IN
            [listing.bedrooms[1], listing.bathrooms[1], listing.suites[1], listing.parkingSpaces[1]]]),
           'bad_rooms', NULL)
    ]) AS rule
    FROM records
)
WHERE rule IS NOT NULL
