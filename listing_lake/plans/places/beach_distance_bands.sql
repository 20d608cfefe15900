WITH banded AS (
    SELECT extracted_date, city, rate,
        if(is_located,
           list_max([m FOR m IN [0, 100, 250, 500, 1000, 2000, 5000] IF m <= round(metres, 2)]),
           -1) AS band_from,
        median(rate) OVER (PARTITION BY extracted_date, city) AS city_rate
    FROM priced LEFT JOIN nearest_beach USING (lat, lon)
)
SELECT extracted_date, city, band_from, count(*) AS n_rows, median(rate) AS median_rate,
    median(rate) / max(city_rate) AS ratio_to_city
FROM banded
GROUP BY ALL
