SELECT list_id, position, kind, lat, lon FROM landmark_points
