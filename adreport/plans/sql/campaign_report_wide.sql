-- Each current campaign report row with the first entry of each metric as a column.
SELECT entity_id, start_time, end_time, account_id, entity_name, day,
    stats[list_position(types, 'CLICKS')].field_value AS clicks,
    stats[list_position(types, 'FIRST_QUARTILES')].field_value AS first_quartiles,
    stats[list_position(types, 'IMPRESSIONS')].field_value AS impressions,
    stats[list_position(types, 'MIDPOINTS')].field_value AS midpoints,
    stats[list_position(types, 'SPEND')].field_value AS spend,
    stats[list_position(types, 'REACH')].field_value AS reach,
    stats[list_position(types, 'VIDEO_VIEWS')].field_value AS video_views,
    stats[list_position(types, 'THIRD_QUARTILES')].field_value AS third_quartiles,
    stats[list_position(types, 'LEADS')].field_value AS leads,
    stats[list_position(types, 'STARTS')].field_value AS starts,
    stats[list_position(types, 'PURCHASES')].field_value AS purchases,
    stats[list_position(types, 'REVENUE')].field_value AS revenue,
    stats[list_position(types, 'PAGE_VIEWS')].field_value AS page_views,
    stats[list_position(types, 'ADD_TO_CART')].field_value AS add_to_cart,
    stats[list_position(types, 'COMPLETES')].field_value AS completes,
    stats[list_position(types, 'AVERAGE_ORDER_VALUE')].field_value AS average_order_value,
    stats[list_position(types, 'RETURN_ON_AD_SPEND')].field_value AS return_on_ad_spend,
    stats[list_position(types, 'CUSTOMER_ACQUISITION_COST')].field_value
        AS customer_acquisition_cost,
    stats[list_position(types, 'COST_PER_LEAD')].field_value AS cost_per_lead,
    stats[list_position(types, 'START_CHECKOUT')].field_value AS start_checkout,
    stats[list_position(types, 'SIGN_UPS')].field_value AS sign_ups,
    stats[list_position(types, 'PRODUCTS')].field_value AS products
FROM campaign_days
