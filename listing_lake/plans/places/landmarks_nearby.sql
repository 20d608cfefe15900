SELECT lat, lon, count(list_id) AS n_points, count(DISTINCT list_id) AS n_lists,
    count(DISTINCT kind)::INT AS n_kinds
FROM locations
LEFT JOIN (SELECT * FROM landmark_distances WHERE round(metres, 2) <= 300) USING (lat, lon)
GROUP BY lat, lon
