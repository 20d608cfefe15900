WITH pairs AS (
    SELECT city, price_n AS y,
        unnest(['area', 'monthlyCondoFee', 'yearlyIptu', 'bedrooms', 'bathrooms', 'suites', 'parkingSpace']) AS feature,
        unnest([if(regexp_full_match(text, '[0-9]{1,12}'), nullif(try_cast(text AS BIGINT), 0), NULL)
                FOR text IN [area, monthlyCondoFee, yearlyIptu]]
               || [if(n >= 0, n, NULL) FOR n IN [bedrooms, bathrooms, suites, parkingSpace]]) AS x
    FROM flat
    WHERE price_n IS NOT NULL
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY city, feature ORDER BY x)
            + (count(*) OVER (PARTITION BY city, feature, x) - 1) / 2 AS rank_x,
        rank() OVER (PARTITION BY city, feature, x IS NULL ORDER BY y)
            + (count(*) OVER (PARTITION BY city, feature, x IS NULL, y) - 1) / 2 AS rank_y
    FROM pairs
)
SELECT city, feature, count(x) AS n_pairs,
    CASE WHEN count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
         THEN corr(rank_x, rank_y) FILTER (x IS NOT NULL) END AS spearman
FROM ranked
GROUP BY city, feature
