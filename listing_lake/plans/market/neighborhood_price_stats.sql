SELECT extracted_date, city, neighborhood, count(*) AS n_rows, count(rate) AS n_priced,
    avg(rate) AS mean_rate, stddev_samp(rate) AS sd_rate, quantile_cont(rate, 0.25) AS q1_rate,
    median(rate) AS median_rate, quantile_cont(rate, 0.75) AS q3_rate
FROM flat
GROUP BY ALL
