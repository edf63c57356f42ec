-- The newest row of each report key, and how often the key was fetched.
SELECT stream_name, entity_id, start_time, end_time, record_id, fetched_at, account_id, stats,
    count(*) OVER same_key AS version_count,
    min(fetched_at) OVER same_key AS first_fetched_at
FROM report_versions
WINDOW same_key AS (PARTITION BY stream_name, entity_id, start_time, end_time)
QUALIFY recency = 1
