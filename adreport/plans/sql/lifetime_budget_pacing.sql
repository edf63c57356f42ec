-- Running spend of lifetime budgets against an even plan over the flight.
WITH days AS (
    SELECT ad_set_id, day, sum(spend) AS spend,
        sum(sum(spend)) OVER (PARTITION BY ad_set_id ORDER BY day) AS so_far
    FROM linked_ad_days GROUP BY ad_set_id, day
), flights AS (
    SELECT id AS ad_set_id, budget.micro_amount * 0.000001 AS amount,
        epoch_us(start_time) AS begins, epoch_us(end_time) AS ends
    FROM ad_sets
    WHERE budget.type = 'LIFETIME' AND budget.micro_amount > 0 AND start_time < end_time
)
SELECT ad_set_id, day, amount::DOUBLE AS budget, spend::DOUBLE AS spend,
    so_far::DOUBLE AS spend_to_date,
    budget * greatest(0, least(1, (epoch_us(day + 1) - begins) / (ends - begins)))
        AS planned_to_date,
    spend_to_date / nullif(planned_to_date, 0) AS pace,
    so_far > amount AS over_budget
FROM days JOIN flights USING (ad_set_id)
