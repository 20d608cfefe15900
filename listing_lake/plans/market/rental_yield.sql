SELECT city, neighborhood, count(*) AS n_ads, median(sale_price::DOUBLE) AS median_sale,
    median(rent::DOUBLE) AS median_rent, median(12 * rent / sale_price) AS median_yield
FROM current_ads
WHERE sale_price > 0 AND rent > 0
GROUP BY ALL
