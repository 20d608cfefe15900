SELECT lat, lon, kind, best.list_id, best.position, round(best.metres, 2) AS distance_m, n_rows
FROM (
    SELECT lat, lon, kind, n_rows, min({metres: metres, list_id: list_id, position: position}) AS best
    FROM landmark_distances
    WHERE kind IS NOT NULL
    GROUP BY ALL
)
