-- The click rate of the ad sets that use each targeting id.
WITH per_ad_set AS (
    SELECT ad_set_id, sum(impressions) AS shown, sum(clicks) AS clicked
    FROM linked_ad_days GROUP BY ALL
), per_target AS (
    SELECT list_name, target_value AS target_id, count(*) AS ad_set_count,
        sum(coalesce(shown, 0))::DOUBLE AS impressions, sum(coalesce(clicked, 0))::DOUBLE AS clicks
    FROM (SELECT DISTINCT * EXCLUDE (position) FROM target_items)
    LEFT JOIN per_ad_set USING (ad_set_id)
    WHERE target_value IS NOT NULL AND ends_with(list_name, '_ids')
    GROUP BY ALL
)
SELECT *, clicks / nullif(impressions, 0) AS click_rate,
    click_rate / (SELECT nullif(sum(clicks), 0) / nullif(sum(impressions), 0)::DOUBLE FROM ad_days)
        AS lift
FROM per_target
