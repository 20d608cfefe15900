WITH rates AS (
    SELECT city, neighborhood, date_trunc('month', extracted_date)::DATE AS month, rate FROM priced
),
calendar AS (
    SELECT city, neighborhood,
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM rates GROUP BY city, neighborhood
),
months AS (
    SELECT c.*, count(rate) FILTER (month = month_start) AS n_rows,
        median(rate) FILTER (month = month_start) AS median_rate, median(rate) AS rolling_rate
    FROM calendar c
    LEFT JOIN rates r ON r.city IS NOT DISTINCT FROM c.city
        AND r.neighborhood IS NOT DISTINCT FROM c.neighborhood
        AND month BETWEEN month_start - INTERVAL 2 MONTH AND month_start
    GROUP BY ALL
),
filled AS (
    SELECT *, last_value(median_rate IGNORE NULLS)
        OVER (PARTITION BY city, neighborhood ORDER BY month_start) AS filled_rate
    FROM months
)
SELECT city, neighborhood, month_start, n_rows, median_rate, filled_rate,
    filled_rate / lag(filled_rate) OVER (PARTITION BY city, neighborhood ORDER BY month_start) AS change_ratio,
    rolling_rate
FROM filled
