-- Each ad record under every alias whose filter it passes.
SELECT DISTINCT alias, record_id, id, ad_set_id, status, fetched_at
FROM (
    SELECT 'all_ads' AS alias, * FROM ad_records
    UNION ALL SELECT 'live_ads', * FROM ad_records WHERE delivery = 'ON' AND status = 'ACTIVE'
    UNION ALL SELECT 'rejected_ads', * FROM ad_records WHERE status = 'REJECTED'
    UNION ALL SELECT 'tracked_ads', * FROM ad_records WHERE len(third_party_tracking) > 0
)
