SELECT lat, lon, count(*) AS n_rows,
    count(DISTINCT [street, streetNumber]) FILTER (street != '' AND streetNumber != '') AS n_addresses
FROM flat
WHERE is_located
GROUP BY lat, lon
HAVING n_addresses >= 5
