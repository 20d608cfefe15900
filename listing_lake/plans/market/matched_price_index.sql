WITH prices AS (
    SELECT href, city, snapshot, min(price_n) AS price
    FROM flat JOIN snapshots USING (extracted_date)
    WHERE href IS NOT NULL AND city IS NOT NULL AND price_n IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT now.city, now.snapshot, now.price / was.price AS ratio
    FROM prices now
    JOIN prices was ON was.href = now.href AND was.city = now.city AND was.snapshot = now.snapshot - 1
    WHERE now.price / was.price BETWEEN 0.5 AND 2
),
links AS (
    SELECT city, extracted_date, count(ratio) AS n_pairs, coalesce(exp(avg(ln(ratio))), 1) AS link_ratio
    FROM (SELECT DISTINCT city FROM prices) CROSS JOIN snapshots LEFT JOIN pairs USING (city, snapshot)
    GROUP BY ALL
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY city ORDER BY extracted_date) AS price_index
FROM links
