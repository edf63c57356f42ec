-- Each asset's click rate by week since its first delivery.
WITH delivered AS (
    SELECT assets.asset_id, entity_id, impressions, clicks,
        ((day - min(day) OVER (PARTITION BY assets.asset_id)) // 7)::INT AS week_no
    FROM ad_days JOIN ads ON id = entity_id
    WHERE impressions > 0 AND assets.asset_id IS NOT NULL
), weeks AS (
    SELECT asset_id, week_no, count(DISTINCT entity_id) AS ad_count,
        sum(impressions)::DOUBLE AS impressions, sum(clicks)::DOUBLE AS clicks,
        sum(clicks) / sum(impressions)::DOUBLE AS click_rate
    FROM delivered GROUP BY ALL
)
SELECT w.*, w.click_rate / nullif(opening.click_rate, 0) AS rate_vs_first
FROM weeks w JOIN weeks opening ON opening.asset_id = w.asset_id AND opening.week_no = 0
