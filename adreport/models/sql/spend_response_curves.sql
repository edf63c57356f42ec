-- Each campaign's least-squares line of ln(clicks) on ln(spend).
WITH days AS (
    SELECT campaign_id, day, sum(spend) AS spend, sum(clicks) AS clicks
    FROM campaign_days GROUP BY ALL
)
SELECT campaign_id, count(*) AS day_count,
    if(count(DISTINCT clicks) > 1, regr_slope(ln(clicks), ln(spend)), 0) AS elasticity,
    regr_intercept(ln(clicks), ln(spend)) AS intercept,
    if(count(DISTINCT clicks) > 1, regr_r2(ln(clicks), ln(spend)), NULL) AS r_squared
FROM days WHERE spend > 0 AND clicks > 0
GROUP BY ALL
HAVING count(*) >= 14 AND count(DISTINCT spend) > 1
