-- Current report rows of listed campaigns in the default window, with four metrics.
SELECT entity_id, start_time, end_time, account_id,
    [
        entry FOR entry IN coalesce(stats, [])
        IF entry.field_type IN ('IMPRESSIONS', 'CLICKS', 'SPEND', 'SIGN_UPS')
    ] AS stats
FROM campaign_days
WHERE entity_type = 'CAMPAIGN' AND day >= '2025-01-01' AND day < '2025-12-31'
    AND entity_id IN (SELECT id FROM campaigns)
