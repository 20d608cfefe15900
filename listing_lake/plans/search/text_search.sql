WITH asked AS (
    SELECT search_id, extracted_date, nullif(city, '') AS city,
        list_distinct(regexp_extract_all(strip_accents(lower(q)), '[\pL\p{Nd}]+')) AS terms
    FROM searches
),
texts AS (
    SELECT extracted_date, city, listing_id,
        regexp_extract_all(strip_accents(lower(coalesce(listing.title, ''))), '[\pL\p{Nd}]+') AS title,
        regexp_extract_all(strip_accents(lower(coalesce(listing.description, ''))), '[\pL\p{Nd}]+') AS body
    FROM records
)
SELECT search_id, len(terms)::INT AS n_terms,
    count(DISTINCT listing_id) FILTER (list_has_all(title || body, terms)) AS n_ads,
    count(DISTINCT listing_id) FILTER (list_has_all(title, terms)) AS n_title_ads
FROM (SELECT * FROM asked WHERE len(terms) > 0) a
LEFT JOIN texts t ON t.extracted_date = a.extracted_date AND (a.city IS NULL OR a.city = t.city)
GROUP BY search_id, terms
