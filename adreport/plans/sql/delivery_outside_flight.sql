-- Delivery of each ad before and after its flight.
SELECT a.id AS ad_id,
    CASE WHEN d.end_time <= coalesce(a.start_time, s.start_time) THEN 'before'
        WHEN d.start_time >= coalesce(a.end_time, s.end_time) THEN 'after'
    END AS side,
    a.account_id, count(*) AS report_rows, min(day) AS first_day, max(day) AS last_day,
    sum(impressions)::DOUBLE AS impressions, sum(spend)::DOUBLE AS spend
FROM ad_days d JOIN ads a ON a.id = entity_id LEFT JOIN ad_sets s ON s.id = a.ad_set_id
WHERE d.impressions > 0 AND side IS NOT NULL
GROUP BY ALL
