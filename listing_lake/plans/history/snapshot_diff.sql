SELECT * FROM (
    SELECT ad.href, s.extracted_date,
        CASE WHEN now.href IS NULL THEN if(was.href IS NULL, NULL, 'removed')
             WHEN s.snapshot = ad.first_snapshot THEN 'new'
             WHEN was.href IS NULL THEN 'returned'
             WHEN now.price IS DISTINCT FROM was.price THEN 'repriced' END AS change_type,
        was.price AS old_price, now.price AS new_price
    FROM (SELECT href, min(snapshot) AS first_snapshot FROM presence GROUP BY href) ad
    JOIN snapshots s ON s.snapshot > 1
    LEFT JOIN presence now ON now.href = ad.href AND now.snapshot = s.snapshot
    LEFT JOIN presence was ON was.href = ad.href AND was.snapshot = s.snapshot - 1
)
WHERE change_type IS NOT NULL
