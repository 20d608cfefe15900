-- Every order is walked through for every combination of failures.
SELECT part, filter_order, step::INT AS step,
    sum(n * (first_failure > step)::INT)::BIGINT AS kept,
    sum(n * (first_failure = step)::INT)::BIGINT AS removed,
    sum(n * (first_failure < step AND contains(failed, letter))::INT)::BIGINT AS redundant,
    sum(n * (failed = letter)::INT)::BIGINT AS unique_fails,
    sum(n * (first_failure = step AND good)::INT)::BIGINT AS good_lost,
    sum(n * (first_failure = step AND is_toxic)::INT)::BIGINT AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
    letter AS "filter"
FROM (
    WITH texts AS (
        SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    judged AS (
        SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS is_toxic,
            IF(len(words) < 200, 'A', '')
            || IF(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
            || IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', '')
            || IF(regexp_matches(body, '[#$%&*|]'), 'D', '')
            || IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed
        FROM texts LEFT JOIN labels USING (doc_id)
    ),
    letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
    orders AS (
        SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
        FROM letters a, letters b, letters c, letters d, letters e
        WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
    )
    SELECT *, filter_order[step] AS letter,
        coalesce(list_min([i FOR i IN range(1, 6) IF contains(failed, filter_order[i])]), 6) AS first_failure
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), orders, range(1, 6) steps(step)
)
GROUP BY part, filter_order, step, letter
