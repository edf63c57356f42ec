-- A sorted list request for each account and entity stream, with its bookmark.
SELECT stream_name, account_id,
    'https://api.ads.example/ads/v3/ad_accounts/' || account_id
        || if(stream_name = 'ad_accounts', '', '/' || stream_name)
        || '?sort=asc&order_by=updated_at' AS url,
    (
        SELECT max(updated_at) FROM entity_log e JOIN sync_runs USING (run_id)
        WHERE finished_at IS NOT NULL
            AND e.stream_name = r.stream_name AND e.account_id = r.account_id
    ) AS bookmark
FROM (
    SELECT DISTINCT account_id,
        unnest(['ad_accounts', 'campaigns', 'ad_sets', 'ads']) AS stream_name
    FROM run_accounts
) r
