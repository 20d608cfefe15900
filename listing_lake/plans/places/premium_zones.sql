WITH RECURSIVE placed AS (
    SELECT city, floor(lat * 500)::INT AS cell_y, floor(lon * 500)::INT AS cell_x, rate,
        median(rate) OVER (PARTITION BY city) AS city_rate
    FROM priced WHERE is_located AND city IS NOT NULL
),
cells AS (
    SELECT city, cell_y, cell_x, count(*) AS n, median(rate) AS median_rate
    FROM placed GROUP BY ALL
    HAVING count(*) >= 3 AND median(rate) > max(city_rate)
),
reach AS (
    SELECT city, cell_y, cell_x, cell_y AS y, cell_x AS x, n FROM cells
    UNION
    SELECT r.city, r.cell_y, r.cell_x, c.cell_y, c.cell_x, c.n
    FROM reach r JOIN cells c ON c.city = r.city AND abs(c.cell_y - y) <= 1 AND abs(c.cell_x - x) <= 1
)
SELECT city, cell_y, cell_x, median_rate, min(y) AS zone_y, first(x ORDER BY y, x) AS zone_x,
    count(*) AS zone_cells, sum(reach.n)::BIGINT AS zone_rows
FROM cells JOIN reach USING (city, cell_y, cell_x)
GROUP BY ALL
