-- The daily report request of every listed ad and campaign.
SELECT run_id, account_id, entity_type, id AS entity_id,
    'entity_ids_type=' || entity_type || '&entity_type=' || entity_type
        || '&report_start=' || window_start || 'T00%3A00%3A00Z'
        || '&report_end=' || window_end || 'T00%3A00%3A00Z'
        || '&granularity=DAY&entity_ids=' || replace(url_encode(id), '%20', '+')
        || '&fields=' || array_to_string([
            'CLICKS', 'FIRST_QUARTILES', 'IMPRESSIONS', 'MIDPOINTS', 'SPEND', 'REACH',
            'VIDEO_VIEWS', 'THIRD_QUARTILES', 'LEADS', 'STARTS', 'PURCHASES', 'REVENUE',
            'PAGE_VIEWS', 'ADD_TO_CART', 'COMPLETES', 'AVERAGE_ORDER_VALUE', 'RETURN_ON_AD_SPEND',
            'CUSTOMER_ACQUISITION_COST', 'COST_PER_LEAD', 'START_CHECKOUT', 'SIGN_UPS', 'PRODUCTS'
        ], '&fields=') AS query_string
FROM listed_parents JOIN run_windows USING (run_id)
WHERE id != ''
