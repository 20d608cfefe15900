WITH used AS (SELECT * FROM priced WHERE city IS NOT NULL AND neighborhood IS NOT NULL),
levels AS (
    SELECT city, neighborhood, extracted_date AS day, median(rate) AS level
    FROM used GROUP BY ALL HAVING count(*) >= 5
),
ads AS (
    SELECT * FROM used WHERE href IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY href ORDER BY extracted_date DESC, price_n, city, neighborhood) = 1
)
SELECT href, extracted_date AS seen_date, price_n AS price,
    max(day) FILTER (day <= extracted_date) AS base_date, max(day) AS level_date,
    price_n * arg_max(level, day) / arg_max(level, day) FILTER (day <= extracted_date) AS value_now
FROM ads LEFT JOIN levels USING (city, neighborhood)
GROUP BY href, extracted_date, price_n
