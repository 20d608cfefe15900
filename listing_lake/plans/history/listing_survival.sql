WITH ads AS (
    SELECT min(city) AS city, (max(snapshot) - min(snapshot) + 1)::INT AS duration,
        max(snapshot) < (SELECT max(snapshot) FROM snapshots) AS ended
    FROM flat_listings JOIN snapshots USING (extracted_date)
    WHERE href IS NOT NULL
    GROUP BY href
    HAVING min(snapshot) > 1
),
steps AS (
    SELECT city, duration,
        (SELECT count(*) FROM ads b
         WHERE b.city IS NOT DISTINCT FROM a.city AND b.duration >= a.duration) AS n_at_risk,
        count(*) FILTER (ended) AS n_ended, count(*) FILTER (NOT ended) AS n_censored
    FROM ads a
    GROUP BY city, duration
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY city ORDER BY duration) AS survival
FROM steps
