SELECT root, extracted_date,
    max(modified_at) FILTER (layer = 'raw' AND ends_with(name, '.json')) AS raw_at,
    max(modified_at) FILTER (layer = 'processed' AND name = '_SUCCESS') AS processed_at,
    max(modified_at) FILTER (layer = 'curated' AND name = '_SUCCESS') AS curated_at,
    CASE WHEN raw_at IS NULL THEN 'extract'
         WHEN NOT coalesce(processed_at >= raw_at, false) THEN 'transform'
         WHEN NOT coalesce(curated_at >= processed_at, false) THEN 'curate'
         ELSE 'done' END AS resume_from
FROM scheduled_objects
GROUP BY root, extracted_date
