SELECT href, title, description, street, streetNumber, neighborhood, nullif(city, '') AS city,
    state, zipcode, lat, lon, price, monthlyCondoFee, yearlyIptu, area, bedrooms, bathrooms, suites,
    parkingSpace, amenities, elevator,
    coalesce(list_contains(amenities, 'POOL'), false)::INT AS pool,
    coalesce(regexp_matches(description, '(frente|vista) (para o|pro) mar|vista ao mar'), false)::INT
        AS oceanView,
    coalesce(contains(description, 'Aceita financiamento.'), false)::INT AS financing,
    dist_from_beach, extracted_date
FROM flat LEFT JOIN (
    SELECT DISTINCT lat, lon, dist_from_beach FROM curated WHERE isfinite(lat) AND isfinite(lon)
) USING (lat, lon)
