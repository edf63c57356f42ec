-- For each ad set and interest, the account's other ad sets with it and an overlapping flight.
WITH bids AS (
    SELECT DISTINCT id AS ad_set_id, account_id, unnest(targets.interest_ids) AS interest_id,
        coalesce(start_time, '-infinity') AS begins, coalesce(end_time, 'infinity') AS ends
    FROM ad_sets WHERE begins < ends
)
SELECT own.ad_set_id, interest_id, account_id, count(*) AS rival_count
FROM bids own JOIN bids rival USING (account_id, interest_id)
WHERE own.ad_set_id != rival.ad_set_id AND own.begins < rival.ends AND rival.begins < own.ends
GROUP BY ALL
