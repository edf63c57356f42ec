-- Each campaign day with the sums of the calendar days that lead up to it.
WITH spans AS (
    SELECT campaign_id, d.day, d.day - past.day AS age, spend, clicks, impressions
    FROM (SELECT DISTINCT campaign_id, day FROM campaign_days) d
    JOIN campaign_days past USING (campaign_id)
    WHERE age BETWEEN 0 AND 27
)
SELECT campaign_id, day,
    sum(spend) FILTER (age = 0)::DOUBLE AS spend,
    sum(spend) FILTER (age < 7)::DOUBLE AS spend_7d,
    sum(spend)::DOUBLE AS spend_28d,
    sum(clicks) FILTER (age < 7) / nullif(sum(impressions) FILTER (age < 7), 0)::DOUBLE
        AS click_rate_7d,
    spend_7d / nullif(sum(spend) FILTER (age BETWEEN 7 AND 13), 0) AS week_ratio
FROM spans
GROUP BY campaign_id, day
