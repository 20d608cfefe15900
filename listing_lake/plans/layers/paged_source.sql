WITH RECURSIVE tries AS (
    SELECT search_id, page_offset, status, len(listings) AS n,
        row_number() OVER (PARTITION BY search_id, page_offset ORDER BY response_id) AS try
    FROM responses
),
walk AS (
    SELECT DISTINCT search_id, 0::BIGINT AS at_offset, 1 AS try, 0::BIGINT AS n_pages,
        0::BIGINT AS n_tries, NULL::VARCHAR AS outcome
    FROM search_pages
    UNION ALL
    SELECT w.search_id, at_offset + coalesce(n, 0), if(n IS NULL, w.try + 1, 1),
        n_pages + (n IS NOT NULL)::INT, n_tries + (t.try IS NOT NULL)::INT,
        CASE WHEN t.try IS NULL THEN 'missing'
             WHEN n = 0 THEN 'complete'
             WHEN at_offset + n > 100 THEN 'limit'
             WHEN n > 0 THEN NULL
             WHEN w.try < 4 AND (status IS NULL OR status = 429 OR status BETWEEN 500 AND 599) THEN NULL
             ELSE 'failed' END
    FROM walk w
    LEFT JOIN tries t ON t.search_id = w.search_id AND page_offset = at_offset AND t.try = w.try
    WHERE outcome IS NULL
)
SELECT search_id, outcome, n_pages, at_offset AS n_records, n_tries FROM walk WHERE outcome IS NOT NULL
