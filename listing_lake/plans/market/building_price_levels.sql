WITH RECURSIVE fit AS (
    SELECT 0 AS sweep, city, street, streetNumber, extracted_date, ln(rate) AS y,
        0::DOUBLE AS building_effect, 0::DOUBLE AS date_effect
    FROM priced
    WHERE rate BETWEEN 1000 AND 100000
        AND city IS NOT NULL AND street IS NOT NULL AND streetNumber IS NOT NULL
    UNION ALL
    SELECT sweep + 1, city, street, streetNumber, extracted_date, y, effect,
        avg(y - effect) OVER (PARTITION BY extracted_date)
    FROM (
        SELECT *, avg(y - date_effect) OVER (PARTITION BY city, street, streetNumber) AS effect
        FROM fit WHERE sweep < 10
    )
)
SELECT city, street, streetNumber, count(*) AS n_rows, count(DISTINCT extracted_date)::INT AS n_snapshots,
    exp(max(building_effect) + (SELECT arg_max(date_effect, extracted_date) FROM fit WHERE sweep = 10)) AS current_rate
FROM fit
WHERE sweep = 10
GROUP BY city, street, streetNumber
