WITH found AS (
    SELECT search_id, listing_id, account_id
    FROM searches s JOIN records r USING (extracted_date)
    WHERE listing_id IS NOT NULL
        AND (coalesce(s.city, '') = '' OR s.city = r.city)
        AND (coalesce(s.state, '') = '' OR s.state = listing.address.state)
        AND (coalesce(s.country, '') = '' OR s.country = listing.address.country)
        AND (coalesce(s.neighborhood, '') = '' OR s.neighborhood = r.neighborhood)
        AND (coalesce(listing_type, '') = '' OR listing_type = listing.listingType)
        AND (coalesce(business, '') = '' OR list_contains(businesses, business))
        AND (coalesce(len(unit_types), 0) = 0 OR list_has_any(unit_types, listing.unitTypes))
        AND (coalesce(len(usage_types), 0) = 0 OR list_has_any(usage_types, listing.usageTypes))
        AND (coalesce(len(unit_sub_types), 0) = 0 OR list_has_any(unit_sub_types, listing.unitSubTypes)
             OR (list_contains(unit_sub_types, 'UnitSubType_NONE') AND len(listing.unitSubTypes) = 0))
)
SELECT search_id, count(DISTINCT listing_id) AS n_ads, count(DISTINCT account_id) AS n_advertisers,
    ceil(n_ads / 20)::BIGINT AS n_pages
FROM searches LEFT JOIN found USING (search_id)
GROUP BY search_id
