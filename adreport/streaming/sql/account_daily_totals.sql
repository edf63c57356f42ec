-- Each account's daily totals over the newest fetch of every ad day.
SELECT account_id, day, count(*) AS report_rows,
    sum(impressions)::DOUBLE AS impressions, sum(clicks)::DOUBLE AS clicks,
    sum(spend)::DOUBLE AS spend, sum(revenue)::DOUBLE AS revenue
FROM ad_days
GROUP BY ALL
