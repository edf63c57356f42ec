-- Campaign days more than six median deviations from the median of the 28 days before.
WITH days AS (
    SELECT campaign_id, day, sum(spend)::DECIMAL(38, 20) AS spend FROM campaign_days GROUP BY ALL
), history AS (
    SELECT d.*, past.spend AS past_spend,
        median(past.spend) OVER (PARTITION BY campaign_id, d.day) AS middle
    FROM days d JOIN days past USING (campaign_id)
    WHERE d.day - past.day BETWEEN 1 AND 28
)
SELECT campaign_id, day, spend::DOUBLE AS spend, history_days, middle::DOUBLE AS median_spend,
    spread::DOUBLE AS deviation, if(spend > middle, 'spike', 'drop') AS direction
FROM (
    SELECT campaign_id, day, spend, middle, count(*)::INT AS history_days,
        median(abs(past_spend - middle)) AS spread
    FROM history GROUP BY ALL
)
WHERE history_days >= 14 AND spread > 0 AND abs(spend - middle) > 6 * spread
