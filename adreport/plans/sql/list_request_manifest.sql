-- The four first list requests of every account of every run.
SELECT run_id, account_id, stream_name,
    'https://api.ads.example/ads/v3/ad_accounts/' || account_id
        || if(stream_name = 'ad_accounts', '', '/' || stream_name) AS url
FROM (
    SELECT *, unnest(['ad_accounts', 'campaigns', 'ad_sets', 'ads']) AS stream_name
    FROM run_accounts
)
