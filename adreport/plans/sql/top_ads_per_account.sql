-- Each account's ten highest-spending ads of a month.
SELECT d.account_id, month,
    (row_number() OVER (account_month ORDER BY sum(spend) DESC, entity_id))::INT AS spend_rank,
    entity_id AS ad_id, a.name AS ad_name,
    sum(spend)::DOUBLE AS spend, sum(clicks)::DOUBLE AS clicks,
    sum(spend) / (sum(sum(spend)) OVER account_month)::DOUBLE AS spend_share
FROM ad_days d LEFT JOIN ads a ON a.id = entity_id
GROUP BY d.account_id, month, entity_id, a.name
HAVING sum(spend) > 0
WINDOW account_month AS (PARTITION BY d.account_id, month)
QUALIFY spend_rank <= 10
