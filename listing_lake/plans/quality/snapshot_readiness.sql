SELECT root, extracted_date,
    count(*) FILTER (is_data) AS n_files,
    coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS total_bytes,
    max(modified_at) FILTER (is_data) AS last_modified,
    n_files > 0 AS ready
FROM (SELECT *, layer = 'processed' AND ends_with(name, '.parquet') AS is_data FROM scheduled_objects)
GROUP BY root, extracted_date
