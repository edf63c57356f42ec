-- Monthly campaign ratios from summed counters.
SELECT campaign_id, month, sum(spend)::DOUBLE AS spend,
    sum(clicks) / nullif(sum(impressions), 0)::DOUBLE AS click_rate,
    sum(completes) / nullif(sum(starts), 0)::DOUBLE AS completion_rate,
    sum(spend) / nullif(sum(impressions), 0)::DOUBLE * 1000 AS cost_per_mille,
    sum(spend) / nullif(sum(clicks), 0)::DOUBLE AS cost_per_click,
    sum(spend) / nullif(sum(leads), 0)::DOUBLE AS cost_per_lead,
    sum(spend) / nullif(sum(purchases), 0)::DOUBLE AS customer_acquisition_cost,
    sum(revenue) / nullif(sum(purchases), 0)::DOUBLE AS average_order_value,
    sum(revenue) / nullif(sum(spend), 0)::DOUBLE AS return_on_ad_spend
FROM campaign_days
GROUP BY ALL
