SELECT account_id,
    last(account.name ORDER BY extracted_date, record_id) FILTER (account.name != '') AS name,
    last(account.licenseNumber ORDER BY extracted_date, record_id)
        FILTER (account.licenseNumber != '') AS license_number,
    count(DISTINCT nullif(account.name, '')) AS n_names,
    min(extracted_date) AS first_date, max(extracted_date) AS last_date,
    count(DISTINCT listing_id) AS n_ads,
    count(DISTINCT listing_id) FILTER (extracted_date = (SELECT max(extracted_date) FROM raw_listings)) AS n_active,
    count(DISTINCT city) AS n_cities
FROM records
WHERE account_id IS NOT NULL
GROUP BY account_id
