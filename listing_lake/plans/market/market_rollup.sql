SELECT extracted_date, (3 - bit_count(grouping(state, city, neighborhood)))::INT AS depth,
    state, city, neighborhood, count(*) AS n_rows, count(DISTINCT href) AS n_ads,
    count(rate) AS n_priced,
    coalesce(sum(price_n) FILTER (rate IS NOT NULL), 0)::DECIMAL(38, 0) AS total_price,
    median(rate) AS median_rate
FROM flat
GROUP BY extracted_date, ROLLUP (state, city, neighborhood)
