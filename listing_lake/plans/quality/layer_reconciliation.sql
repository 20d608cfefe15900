SELECT extracted_date, file_name, count(*) AS n_lines,
    count(*) FILTER (json_type(document) IS DISTINCT FROM 'OBJECT') AS n_rejected,
    count(*) FILTER (json_type(document) = 'OBJECT' AND n_areas = 0) AS n_dropped,
    count(*) FILTER (n_areas > 0) AS n_kept,
    sum(n_areas)::BIGINT AS n_rows,
    max(landed_at) AS landed_at,
    (timezone('UTC', max(landed_at))::DATE - extracted_date)::INT AS days_late
FROM lines
GROUP BY extracted_date, file_name
