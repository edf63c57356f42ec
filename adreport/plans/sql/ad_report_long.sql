-- The first entry of each known metric in each current ad report row.
SELECT entity_id, start_time, end_time, field_type, account_id, day,
    stats[list_position(types, field_type)].field_value AS field_value
FROM (
    SELECT *, unnest([
        'CLICKS', 'FIRST_QUARTILES', 'IMPRESSIONS', 'MIDPOINTS', 'SPEND', 'REACH',
        'VIDEO_VIEWS', 'THIRD_QUARTILES', 'LEADS', 'STARTS', 'PURCHASES', 'REVENUE',
        'PAGE_VIEWS', 'ADD_TO_CART', 'COMPLETES', 'AVERAGE_ORDER_VALUE', 'RETURN_ON_AD_SPEND',
        'CUSTOMER_ACQUISITION_COST', 'COST_PER_LEAD', 'START_CHECKOUT', 'SIGN_UPS', 'PRODUCTS'
    ]) AS field_type
    FROM ad_days
)
WHERE list_contains(types, field_type)
