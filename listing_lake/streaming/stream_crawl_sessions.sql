WITH marked AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY search_id ORDER BY fetched_at)
        > INTERVAL 5 MINUTE AS starts
    FROM responses
)
SELECT search_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_responses,
    count(*) FILTER (status IS DISTINCT FROM 200) AS n_errors,
    min(page_offset) AS min_offset, max(page_offset) AS max_offset
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY search_id ORDER BY fetched_at) AS session FROM marked)
GROUP BY search_id, session
