WITH spells AS (
    SELECT href, min(extracted_date) AS first_date, max(extracted_date) AS last_date,
        count(*)::INT AS n_snapshots,
        coalesce(list(price ORDER BY snapshot) FILTER (price IS NOT NULL), []) AS prices
    FROM (SELECT *, snapshot - row_number() OVER (PARTITION BY href ORDER BY snapshot) AS run FROM presence)
    GROUP BY href, run
)
SELECT href, (row_number() OVER (PARTITION BY href ORDER BY first_date))::INT AS spell,
    first_date, last_date, n_snapshots, (last_date - first_date)::INT AS n_days,
    last_date = (SELECT max(extracted_date) FROM snapshots) AS still_listed,
    prices[1] AS first_price, prices[-1] AS last_price,
    len([i FOR i IN range(1, len(prices)) IF prices[i + 1] < prices[i]])::INT AS n_cuts
FROM spells
