-- Stats entries with a null, unknown or repeated metric name, and rows without stats.
WITH entries AS (
    SELECT stream_name, record_id, (generate_subscripts(stats, 1) - 1)::INT AS entry_no,
        unnest(stats, recursive := true)
    FROM report_log
)
SELECT *,
    CASE WHEN field_type IS NULL THEN 'null_type'
        WHEN field_type NOT IN (
            'CLICKS', 'FIRST_QUARTILES', 'IMPRESSIONS', 'MIDPOINTS', 'SPEND', 'REACH',
            'VIDEO_VIEWS', 'THIRD_QUARTILES', 'LEADS', 'STARTS', 'PURCHASES', 'REVENUE',
            'PAGE_VIEWS', 'ADD_TO_CART', 'COMPLETES', 'AVERAGE_ORDER_VALUE', 'RETURN_ON_AD_SPEND',
            'CUSTOMER_ACQUISITION_COST', 'COST_PER_LEAD', 'START_CHECKOUT', 'SIGN_UPS', 'PRODUCTS'
        ) THEN 'unknown_type'
        WHEN entry_no > min(entry_no) OVER (PARTITION BY stream_name, record_id, field_type)
            THEN 'repeated_type'
    END AS rule
FROM entries
QUALIFY rule IS NOT NULL
UNION ALL
SELECT stream_name, record_id, -1, NULL, NULL, 'null_stats' FROM report_log WHERE stats IS NULL
