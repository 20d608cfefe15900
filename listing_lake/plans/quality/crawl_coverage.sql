WITH totals AS (
    SELECT search_id,
        (SELECT count(*) FROM responses r WHERE r.search_id = s.search_id AND listings IS NULL) AS n_unusable,
        (SELECT count(*) FROM result_pages p WHERE p.search_id = s.search_id) AS n_pages,
        (SELECT count(*) FROM results r WHERE r.search_id = s.search_id) AS n_records,
        (SELECT count(DISTINCT element ->> '$.listing.id') FROM results r
         WHERE r.search_id = s.search_id) AS n_ids,
        (SELECT max(try_cast(document ->> '$.search.totalCount' AS BIGINT)) FROM result_pages p
         WHERE p.search_id = s.search_id) AS total_count
    FROM searches s
)
SELECT *, if(total_count < 0, 0, total_count) - (
    SELECT count(DISTINCT page_offset + position) FROM results r
    WHERE r.search_id = t.search_id AND page_offset + position BETWEEN 0 AND t.total_count - 1
) AS n_missing
FROM totals t
