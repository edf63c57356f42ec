-- Monthly and running spend per account and purchase order.
WITH months AS (
    SELECT d.account_id,
        nullif(translate(
            trim(c.purchase_order, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ), '') AS purchase_order,
        month, currency_code, count(DISTINCT entity_id) AS campaign_count, sum(spend) AS spend
    FROM campaign_days d
    LEFT JOIN campaigns c ON c.id = entity_id
    LEFT JOIN accounts o ON o.id = d.account_id
    GROUP BY ALL
)
SELECT * REPLACE (spend::DOUBLE AS spend),
    (sum(spend) OVER (PARTITION BY account_id, purchase_order ORDER BY month))::DOUBLE
        AS spend_to_date
FROM months
