WITH found AS (
    SELECT extracted_date,
        replace(regexp_replace(substr(node.fullkey, 3), '\[[0-9]+\]', '[]', 'g'), '"', '') AS path,
        CASE node.type WHEN 'VARCHAR' THEN 'string'
             WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
             ELSE lower(node.type) END AS json_type,
        count(DISTINCT line_id) AS n_lines
    FROM (SELECT * FROM lines WHERE json_type(document) = 'OBJECT'), json_tree(document) node
    WHERE node.fullkey != '$'
    GROUP BY 1, 2, 3
)
SELECT *, extracted_date = min(extracted_date) OVER (PARTITION BY path, json_type) AS is_new,
    count(nullif(json_type, 'null')) OVER (PARTITION BY extracted_date, path) > 1 AS is_mixed
FROM found
