WITH bare AS (
    SELECT *, [price, monthlyCondoFee, yearlyIptu, area] AS written,
        [trim(regexp_replace(regexp_replace(trim(text, ' '), '^R\$', ''), 'm²$', ''), ' ')
         FOR text IN written] AS texts
    FROM flat_listings
),
typed AS (
    SELECT *, [
        try_cast(replace(CASE
            WHEN regexp_full_match(text, '[0-9]+([.,][0-9]{1,2})?') THEN text
            WHEN regexp_full_match(text, '[0-9]{1,3}(\.[0-9]{3})+(,[0-9]{1,2})?') THEN replace(text, '.', '')
        END, ',', '.') AS DECIMAL(14, 2)) FOR text IN texts] AS numbers
    FROM bare
)
SELECT href, extracted_date, numbers[1] AS price, numbers[2] AS monthlyCondoFee,
    numbers[3] AS yearlyIptu, numbers[4] AS area,
    CASE WHEN regexp_full_match(replace(zipcode, '-', ''), '[0-9]{8}') THEN replace(zipcode, '-', '') END AS zipcode,
    len([i FOR i IN [1, 2, 3, 4] IF written[i] != '' AND numbers[i] IS NULL])::INT AS n_unparsed
FROM typed
