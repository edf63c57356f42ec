-- Ad set days that spent more than the daily budget in force at their end.
WITH days AS (
    SELECT ad_set_id, day, sum(spend) AS spent FROM linked_ad_days GROUP BY ALL
), in_force AS (
    SELECT days.*, record_id, budget.type, budget.micro_amount * 0.000001 AS amount
    FROM days JOIN ad_set_records ON id = ad_set_id AND (updated_at AT TIME ZONE 'UTC') < day + 1
    QUALIFY row_number() OVER (
        PARTITION BY id, day ORDER BY updated_at DESC, fetched_at DESC, record_id DESC
    ) = 1
)
SELECT ad_set_id, day, record_id AS version_record_id, amount::DOUBLE AS budget,
    spent::DOUBLE AS spend, (spent - amount)::DOUBLE AS overspend
FROM in_force
WHERE type = 'DAILY' AND amount > 0 AND spent > amount
