WITH files AS (
    SELECT root, size_bytes, try_cast(substr(parts[3], 16) AS DATE) AS extracted_date,
        substr(parts[4], 14) AS folder
    FROM object_parts
    WHERE regexp_full_match(object_key,
        '[^/]*/curated/extracted_date=[0-9]{4}-[0-9]{2}-[0-9]{2}/neighborhood=[^/]*/[^/]*\.parquet')
)
SELECT root, extracted_date,
    CASE WHEN folder NOT IN ('', '__HIVE_DEFAULT_PARTITION__') THEN array_to_string([
        if(length(piece) = 3, chr(try_cast('0x' || piece[2:] AS INT)), piece)
        FOR piece IN regexp_extract_all(folder, '(?s)%[0-9A-Fa-f]{2}|.')], '') END AS neighborhood,
    count(*) AS n_files,
    sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes < 16 * 1024 * 1024) AS n_small,
    greatest(1, ceil(total_bytes / (128 * 1024 * 1024)))::BIGINT AS target_files,
    n_files > target_files AS compact
FROM files
WHERE extracted_date IS NOT NULL
GROUP BY 1, 2, 3
