WITH shares AS (
    SELECT extracted_date, city, neighborhood, account_id, count(*) AS n,
        nullif(count(account_id), 0)
            / sum(count(account_id)) OVER (PARTITION BY extracted_date, city, neighborhood) AS share
    FROM snapshot_ads
    GROUP BY extracted_date, city, neighborhood, account_id
)
SELECT extracted_date, city, neighborhood, sum(n)::BIGINT AS n_ads,
    coalesce(sum(n) FILTER (account_id IS NULL), 0)::BIGINT AS n_private,
    count(account_id) AS n_advertisers,
    first(account_id ORDER BY n DESC, account_id) FILTER (account_id IS NOT NULL) AS top_account,
    max(share) AS top_share, sum(share * share) AS hhi
FROM shares
GROUP BY ALL
