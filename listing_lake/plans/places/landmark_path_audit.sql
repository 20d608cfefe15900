WITH steps AS (
    SELECT list_id, position, count(*) OVER (PARTITION BY list_id) AS n_points,
        2 * 6367000 * asin(sqrt(
            pow(sin((radians(lat) - radians(lag(lat) OVER path)) / 2), 2)
            + cos(radians(lag(lat) OVER path)) * cos(radians(lat))
            * pow(sin((radians(lon) - radians(lag(lon) OVER path)) / 2), 2))) AS step
    FROM landmark_points
    WINDOW path AS (PARTITION BY list_id ORDER BY position)
),
judged AS (
    SELECT *, n_points >= 3
        AND least(step, lead(step) OVER (PARTITION BY list_id ORDER BY position)) > 1000 AS is_stray
    FROM steps
)
SELECT list_id, count(position)::INT AS n_points, coalesce(sum(step), 0) AS length_m,
    coalesce(max(step), 0) AS max_gap_m, (count(*) FILTER (is_stray))::INT AS n_stray,
    min(position) FILTER (is_stray) AS first_stray
FROM landmark_lists LEFT JOIN judged USING (list_id)
WHERE len(lats) = len(lons)
GROUP BY list_id
