WITH points AS (
    SELECT city, lat, lon, count(*) AS n_rows, count(DISTINCT href) AS n_hrefs
    FROM flat WHERE is_located AND city IS NOT NULL
    GROUP BY ALL
),
measured AS (
    SELECT *, [
        2 * 6367000 * asin(least(1, sqrt(abs(
            pow(sin((radians(centre_lat) - radians(p[1])) / 2), 2)
            + cos(radians(p[1])) * cos(radians(centre_lat))
            * pow(sin((radians(centre_lon) - radians(p[2])) / 2), 2)))))
        FOR p IN [[lat, lon], [lon, lat]]] AS metres
    FROM points
    JOIN (SELECT city, median(lat) AS centre_lat, median(lon) AS centre_lon FROM points GROUP BY city)
        USING (city)
)
SELECT city, lat, lon, metres[1] AS distance_m, n_rows, n_hrefs,
    abs(lon) <= 90 AND metres[2] <= 10000 AS swapped
FROM measured
WHERE metres[1] > 10000
