SELECT record_id, extracted_date,
    CASE WHEN link IS NOT NULL THEN {'href': link.href} END AS link,
    CASE WHEN listing IS NOT NULL THEN {
        'address': CASE WHEN listing.address IS NOT NULL
                        THEN {'city': listing.address.city, 'point': listing.address.point} END,
        'pricingInfos': [
            CASE WHEN entry IS NOT NULL
                 THEN {'businessType': entry.businessType, 'price': entry.price} END
            FOR entry IN listing.pricingInfos]
    } END AS listing,
    [CASE WHEN media IS NOT NULL THEN {'url': media.url} END FOR media IN medias] AS medias
FROM raw_listings
