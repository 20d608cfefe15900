SELECT extracted_date,
    count(*) FILTER (erased) AS n_erased,
    count(*) FILTER (is_record AND NOT erased) AS n_records,
    coalesce(sum(n_areas) FILTER (NOT erased), 0)::BIGINT AS n_processed,
    n_processed AS n_curated,
    count(DISTINCT document ->> '$.link.href') FILTER (n_areas > 0 AND NOT erased) AS n_hrefs
FROM (
    SELECT *,
        json_type(document) IS NOT DISTINCT FROM 'OBJECT' AS is_record,
        CASE WHEN is_record
             THEN (document ->> '$.account.id') IS NOT DISTINCT FROM 'acc-1'
               OR (document ->> '$.listing.advertiserId') IS NOT DISTINCT FROM 'acc-1'
             ELSE contains(line, '"acc-1"') END AS erased
    FROM lines
)
GROUP BY extracted_date
