-- Daily campaign figures with the campaign's current attributes.
SELECT campaign_id, day, c.name AS campaign_name, c.status, c.objective, c.account_id,
    o.currency_code, count(*) AS report_rows,
    sum(impressions)::DOUBLE AS impressions, sum(clicks)::DOUBLE AS clicks,
    sum(spend)::DOUBLE AS spend, sum(sign_ups)::DOUBLE AS sign_ups
FROM campaign_days
LEFT JOIN campaigns c ON c.id = campaign_id
LEFT JOIN accounts o ON o.id = c.account_id
GROUP BY ALL
