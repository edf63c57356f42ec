-- The ad sets that have spent 80 or 100 percent of their lifetime budget.
WITH days AS (
    SELECT ad_set_id, day,
        sum(sum(spend)) OVER (PARTITION BY ad_set_id ORDER BY day) AS so_far,
        sum(sum(spend)) OVER (PARTITION BY ad_set_id) AS total
    FROM linked_ad_days GROUP BY ad_set_id, day
), thresholds AS (
    SELECT id AS ad_set_id, unnest([80, 100]) AS threshold_percent,
        budget.micro_amount * 0.000001 AS amount
    FROM ad_sets WHERE budget.type = 'LIFETIME' AND budget.micro_amount > 0
)
SELECT ad_set_id, threshold_percent, min(day) AS crossed_on,
    amount::DOUBLE AS budget, total::DOUBLE AS total_spend
FROM days JOIN thresholds USING (ad_set_id)
WHERE least(so_far, total) * 100 >= amount * threshold_percent
GROUP BY ALL
