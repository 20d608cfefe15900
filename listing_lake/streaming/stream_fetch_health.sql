SELECT to_timestamp((floor(epoch(fetched_at) / 600) - back) * 600) AS window_start,
    count(*) AS n_responses,
    count(listings) AS n_usable,
    count(*) FILTER (status = 200 AND listings IS NULL) AS n_broken,
    count(*) FILTER (status = 429) AS n_throttled,
    count(*) FILTER (status BETWEEN 500 AND 599) AS n_server,
    count(*) FILTER (status IS NULL) AS n_timeout,
    n_responses - n_usable - n_broken - n_throttled - n_server - n_timeout AS n_other,
    coalesce(sum(len(listings)), 0)::BIGINT AS n_records
FROM responses, range(3) steps(back)
GROUP BY 1
