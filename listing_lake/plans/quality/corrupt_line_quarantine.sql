SELECT * FROM (
    SELECT line_id, extracted_date, file_name, line,
        CASE WHEN payload = '' THEN 'blank'
             WHEN document IS NULL THEN 'malformed'
             WHEN json_type(document) != 'OBJECT' THEN 'not_object'
             WHEN json_type(document, '$.listing') IS DISTINCT FROM 'OBJECT' THEN 'no_listing'
             WHEN n_areas = 0 THEN 'no_area' END AS reason,
        line_id = max(line_id) OVER (PARTITION BY extracted_date, file_name) AS is_last
    FROM lines
)
WHERE reason IS NOT NULL
