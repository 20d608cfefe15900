SELECT extracted_date, nullif(neighborhood, '') AS neighborhood, count(*) AS n_rows,
    sum(elevator)::BIGINT AS n_elevator, sum(oceanView)::BIGINT AS n_ocean_view,
    count(*) FILTER (is_located) AS n_located,
    count(*) FILTER (is_located AND round(metres, 2) <= 250) AS n_beachfront
FROM flat LEFT JOIN nearest_beach USING (lat, lon)
GROUP BY 1, 2
