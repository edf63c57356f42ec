-- The additive ad metrics summed by day, campaign, account and currency.
SELECT
    CASE grouping(account_id, campaign_id, day)
        WHEN 0 THEN 'day' WHEN 1 THEN 'campaign' WHEN 3 THEN 'account' ELSE 'currency'
    END AS level,
    currency_code, account_id, campaign_id, day,
    count(*) AS report_rows,
    count(DISTINCT entity_id) AS ad_count,
    sum(clicks)::DOUBLE AS clicks,
    sum(first_quartiles)::DOUBLE AS first_quartiles,
    sum(impressions)::DOUBLE AS impressions,
    sum(midpoints)::DOUBLE AS midpoints,
    sum(spend)::DOUBLE AS spend,
    sum(video_views)::DOUBLE AS video_views,
    sum(third_quartiles)::DOUBLE AS third_quartiles,
    sum(leads)::DOUBLE AS leads,
    sum(starts)::DOUBLE AS starts,
    sum(purchases)::DOUBLE AS purchases,
    sum(revenue)::DOUBLE AS revenue,
    sum(page_views)::DOUBLE AS page_views,
    sum(add_to_cart)::DOUBLE AS add_to_cart,
    sum(completes)::DOUBLE AS completes,
    sum(start_checkout)::DOUBLE AS start_checkout,
    sum(sign_ups)::DOUBLE AS sign_ups,
    sum(products)::DOUBLE AS products
FROM linked_ad_days
GROUP BY currency_code, ROLLUP (account_id, campaign_id, day)
