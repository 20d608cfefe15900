SELECT record_id, extracted_date, href, businesses[1] AS first_type,
    listing.pricingInfos[1].price AS first_price,
    (list_position(businesses, 'SALE') - 1)::INT AS sale_index,
    sale_text AS sale_price,
    listing.pricingInfos[sale_index + 1].monthlyCondoFee AS sale_condo_fee,
    listing.pricingInfos[sale_index + 1].yearlyIptu AS sale_tax
FROM records
WHERE len(businesses) > 0 AND businesses[1] IS DISTINCT FROM 'SALE'
