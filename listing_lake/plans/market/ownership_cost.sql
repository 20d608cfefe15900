WITH costs AS (
    SELECT *,
        CASE WHEN regexp_full_match(monthlyCondoFee, '[0-9]{1,12}') AND regexp_full_match(yearlyIptu, '[0-9]{1,12}')
             THEN 12 * monthlyCondoFee::DOUBLE + yearlyIptu::DOUBLE END AS cost
    FROM priced
)
SELECT extracted_date, city, neighborhood, count(*) AS n_priced, count(cost) AS n_known,
    median(cost) AS median_cost, median(cost / area_n) AS median_cost_per_m2,
    median(cost / price_n) AS median_cost_share
FROM costs
GROUP BY ALL
