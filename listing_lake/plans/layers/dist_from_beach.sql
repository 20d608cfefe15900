SELECT href, extracted_date, f.lat, f.lon, point_id, round(metres, 2)::FLOAT AS nearest_m,
    coalesce(round(first_point_metres, 2), 0)::FLOAT AS first_point_m
FROM flat_listings f LEFT JOIN nearest_beach b ON f.lat = b.lat AND f.lon = b.lon
