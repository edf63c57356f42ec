-- Each additive campaign metric that differs between two successive fetches of a key.
WITH figures AS (
    SELECT *, stats[list_position(types, field_type)].field_value AS figure
    FROM (
        SELECT *, unnest([
            'CLICKS', 'FIRST_QUARTILES', 'IMPRESSIONS', 'MIDPOINTS', 'SPEND', 'VIDEO_VIEWS',
            'THIRD_QUARTILES', 'LEADS', 'STARTS', 'PURCHASES', 'REVENUE', 'PAGE_VIEWS',
            'ADD_TO_CART', 'COMPLETES', 'START_CHECKOUT', 'SIGN_UPS', 'PRODUCTS'
        ]) AS field_type
        FROM report_versions WHERE stream_type = 'CAMPAIGN'
    )
)
SELECT n.record_id, field_type, entity_id, start_time, n.fetched_at,
    o.record_id AS previous_record_id, o.figure AS old_value, n.figure AS new_value
FROM figures n JOIN figures o USING (entity_id, start_time, end_time, field_type)
WHERE o.recency = n.recency + 1 AND o.figure IS DISTINCT FROM n.figure
