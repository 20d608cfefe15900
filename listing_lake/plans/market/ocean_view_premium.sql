WITH strata AS (
    SELECT city, sum(oceanView) AS n_view, sum(1 - oceanView) AS n_plain,
        median(rate) FILTER (oceanView = 1) / median(rate) FILTER (oceanView = 0) AS ratio
    FROM priced
    WHERE city IS NOT NULL AND neighborhood IS NOT NULL AND bedrooms IS NOT NULL
    GROUP BY extracted_date, city, neighborhood, bedrooms
)
SELECT city, count(*) AS n_strata, sum(n_view)::BIGINT AS n_view, sum(n_plain)::BIGINT AS n_plain,
    exp(sum(n_view * ln(ratio)) / sum(n_view)) AS premium
FROM strata
WHERE ratio IS NOT NULL
GROUP BY city
