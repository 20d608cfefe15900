WITH placed AS (
    SELECT extracted_date, floor(lat * 200)::INT AS cell_y, floor(lon * 200)::INT AS cell_x, rate
    FROM priced WHERE is_located
),
cells AS (
    SELECT extracted_date, cell_y, cell_x, count(*) AS n_rows, median(rate) AS median_rate
    FROM placed GROUP BY ALL
)
SELECT c.*, count(*) AS block_rows, median(rate) AS block_rate
FROM cells c
JOIN placed p ON p.extracted_date = c.extracted_date
    AND abs(p.cell_y - c.cell_y) <= 1 AND abs(p.cell_x - c.cell_x) <= 1
GROUP BY ALL
