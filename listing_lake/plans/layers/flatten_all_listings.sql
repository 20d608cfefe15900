SELECT record_id, coalesce(n - 1, -1)::INT AS area_index, extracted_date, listing_id, href,
    listing.title, listing.description, listing.address.street, listing.address.streetNumber,
    neighborhood, city, listing.address.state, listing.address.zipCode AS zipcode, lat, lon,
    listing.pricingInfos[1].price AS price,
    listing.pricingInfos[1].monthlyCondoFee AS monthlyCondoFee,
    listing.pricingInfos[1].yearlyIptu AS yearlyIptu,
    listing.usableAreas[n] AS area,
    listing.bedrooms[1] AS bedrooms, listing.bathrooms[1] AS bathrooms,
    listing.suites[1] AS suites, listing.parkingSpaces[1] AS parkingSpace, listing.amenities
FROM records
LEFT JOIN (
    SELECT record_id, generate_subscripts(listing.usableAreas, 1) AS n FROM raw_listings
) USING (record_id)
