-- Monthly spend as known at the close, and what has changed it since.
WITH closed AS (
    SELECT entity_id, start_time, end_time, arg_min(spend, recency) AS at_close
    FROM report_versions
    WHERE stream_type = 'AD' AND fetched_at < TIMESTAMPTZ '2025-12-01 00:00:00+00'
    GROUP BY ALL
)
SELECT account_id, month,
    sum(coalesce(at_close, 0))::DOUBLE AS closed_spend,
    sum(coalesce(spend - at_close, 0))::DOUBLE AS restated_spend,
    sum(if(at_close IS NULL, spend, 0))::DOUBLE AS late_spend,
    sum(spend)::DOUBLE AS current_spend,
    count(*) FILTER (spend != at_close) AS restated_keys
FROM ad_days LEFT JOIN closed USING (entity_id, start_time, end_time)
WHERE day < '2025-12-01'
GROUP BY ALL
