SELECT record_id, extracted_date, listing_id, href, neighborhood
FROM records
WHERE city = 'Santos' AND listing.address.state = 'São Paulo' AND listing.address.country = 'Brasil'
    AND listing.listingType = 'USED'
    AND list_contains(businesses, 'SALE')
    AND list_contains(listing.unitTypes, 'APARTMENT')
    AND list_contains(listing.usageTypes, 'RESIDENTIAL')
    AND (len(listing.unitSubTypes) = 0
         OR list_has_any(listing.unitSubTypes, ['DUPLEX', 'LOFT', 'STUDIO', 'TRIPLEX']))
