WITH judged AS (
    SELECT search_id, unnest([
        {criterion: 'city', used: city != '', met: city = (j ->> '$.address.city')},
        {criterion: 'state', used: state != '', met: state = (j ->> '$.address.state')},
        {criterion: 'country', used: country != '', met: country = (j ->> '$.address.country')},
        {criterion: 'neighborhood', used: neighborhood != '',
         met: neighborhood = (j ->> '$.address.neighborhood')},
        {criterion: 'listing_type', used: listing_type != '', met: listing_type = (j ->> '$.listingType')},
        {criterion: 'business', used: business != '',
         met: list_contains(j ->> '$.pricingInfos[*].businessType', business)},
        {criterion: 'unit_types', used: len(unit_types) > 0,
         met: list_has_any(unit_types, j ->> '$.unitTypes[*]')},
        {criterion: 'unit_sub_types', used: len(unit_sub_types) > 0,
         met: list_has_any(unit_sub_types, j ->> '$.unitSubTypes[*]')
            OR (list_contains(unit_sub_types, 'UnitSubType_NONE') AND (j ->> '$.unitSubTypes') = '[]')},
        {criterion: 'usage_types', used: len(usage_types) > 0,
         met: list_has_any(usage_types, j ->> '$.usageTypes[*]')}
    ], recursive := true)
    FROM searches
    JOIN (SELECT search_id, element -> '$.listing' AS j FROM results WHERE json_type(element) = 'OBJECT')
        USING (search_id)
)
SELECT search_id, criterion, count(*) AS n_results, count(*) FILTER (met IS NOT true) AS n_missed
FROM judged
WHERE used
GROUP BY search_id, criterion
