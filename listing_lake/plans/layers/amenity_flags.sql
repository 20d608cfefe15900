SELECT href, extracted_date, area, elevator,
    coalesce(list_contains(amenities, 'POOL'), false)::INT AS pool,
    coalesce(list_contains(amenities, 'GYM'), false)::INT AS gym,
    coalesce(list_contains(amenities, 'BALCONY'), false)::INT AS balcony,
    coalesce(list_contains(amenities, 'FURNISHED'), false)::INT AS furnished,
    coalesce(list_contains(amenities, 'CONCIERGE_24H'), false)::INT AS concierge,
    coalesce(len(list_distinct(amenities)), 0)::INT AS n_amenities
FROM flat
