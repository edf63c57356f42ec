-- Each campaign's day beside the sum of its ads' days.
WITH of_ads AS (
    SELECT campaign_id, day, sum(COLUMNS(['spend', 'impressions', 'clicks']))
    FROM linked_ad_days GROUP BY ALL
), of_campaign AS (
    SELECT campaign_id, day, sum(COLUMNS(['spend', 'impressions', 'clicks']))
    FROM campaign_days GROUP BY ALL
)
SELECT campaign_id, day,
    a.spend::DOUBLE AS ads_spend, c.spend::DOUBLE AS campaign_spend,
    a.impressions::DOUBLE AS ads_impressions, c.impressions::DOUBLE AS campaign_impressions,
    a.clicks::DOUBLE AS ads_clicks, c.clicks::DOUBLE AS campaign_clicks,
    CASE WHEN c.day IS NULL THEN 'ads_only'
        WHEN a.day IS NULL THEN 'campaign_only'
        WHEN a.impressions = c.impressions AND a.clicks = c.clicks
            AND abs(a.spend - c.spend) <= 0.01 THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM of_ads a FULL JOIN of_campaign c USING (campaign_id, day)
