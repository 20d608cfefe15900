WITH RECURSIVE numbers AS (
    SELECT DISTINCT account_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM (
        SELECT account_id, unnest(list_concat(
            [account.phones.primary, account.phones.mobile, listing.whatsappNumber],
            listing.advertiserContact.phones)) AS phone
        FROM records WHERE account_id IS NOT NULL
    )
),
edges AS (
    SELECT DISTINCT a.account_id AS one, b.account_id AS other
    FROM numbers a JOIN numbers b USING (digits) WHERE length(digits) >= 8
),
reach AS (
    SELECT DISTINCT account_id, account_id AS reached FROM numbers
    UNION
    SELECT account_id, other FROM reach JOIN edges ON one = reached
)
SELECT r.account_id, min(reached) AS network_id, count(DISTINCT reached) AS n_accounts,
    count(DISTINCT listing_id) AS n_ads
FROM reach r JOIN records a ON a.account_id = reached
GROUP BY r.account_id
