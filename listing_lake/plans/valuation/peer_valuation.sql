WITH used AS (
    SELECT row_number() OVER () AS id, * FROM priced
    WHERE city IS NOT NULL AND neighborhood IS NOT NULL AND bedrooms IS NOT NULL
)
SELECT a.href, a.extracted_date, a.price_n AS price, a.area_n AS area, count(*) AS n_peers,
    CASE WHEN count(*) >= 5 THEN median(b.rate) * a.area_n END AS fair_price,
    a.price_n / fair_price AS price_ratio,
    CASE WHEN count(*) >= 5 THEN count(*) FILTER (b.rate < a.rate) / count(*) END AS cheaper_share
FROM used a JOIN used b USING (extracted_date, city, neighborhood, bedrooms)
WHERE 5 * abs(a.area_n - b.area_n) <= a.area_n
GROUP BY a.id, a.href, a.extracted_date, a.price_n, a.area_n
