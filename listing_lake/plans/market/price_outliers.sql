WITH quartiles AS (
    SELECT extracted_date, city, neighborhood,
        list_sort(list(rate))[ceil(count(*) / 4)::INT] AS q1,
        list_sort(list(rate))[ceil(3 * count(*) / 4)::INT] AS q3
    FROM priced
    GROUP BY extracted_date, city, neighborhood
    HAVING count(*) >= 8
)
SELECT href, p.extracted_date, p.city, p.neighborhood, rate, q1, q3, if(rate < q1, 'low', 'high') AS side
FROM priced p
JOIN quartiles q ON p.extracted_date = q.extracted_date AND p.city IS NOT DISTINCT FROM q.city
    AND p.neighborhood IS NOT DISTINCT FROM q.neighborhood
WHERE rate < q1 - 1.5 * (q3 - q1) OR rate > q3 + 1.5 * (q3 - q1)
