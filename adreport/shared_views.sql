-- Views that the definitions of the jobs' results have in common.
WITH accounts AS (
    SELECT * FROM account_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
), campaigns AS (
    SELECT * FROM campaign_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
), ad_sets AS (
    SELECT * FROM ad_set_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
), ads AS (
    SELECT * FROM ad_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
), entity_log AS (
    SELECT 'ad_accounts' AS stream_name, * FROM account_records
    UNION BY NAME SELECT 'campaigns' AS stream_name, * FROM campaign_records
    UNION BY NAME SELECT 'ad_sets' AS stream_name, * FROM ad_set_records
    UNION BY NAME SELECT 'ads' AS stream_name, * FROM ad_records
), listed_parents AS (
    SELECT run_id, account_id, 'AD' AS entity_type, id FROM ad_records
    UNION SELECT run_id, account_id, 'CAMPAIGN', id FROM campaign_records
), report_log AS (
    SELECT 'ads_daily_report' AS stream_name, 'AD' AS stream_type, * FROM ad_report_records
    UNION SELECT 'campaign_daily_report', 'CAMPAIGN', * FROM campaign_report_records
), report_versions AS (
    SELECT *,
        (start_time AT TIME ZONE 'UTC')::DATE AS day,
        date_trunc('month', day)::DATE AS month,
        [entry.field_type FOR entry IN stats] AS types,
        [entry.field_value FOR entry IN stats] AS amounts,
        coalesce(amounts[list_position(types, 'CLICKS')], 0) AS clicks,
        coalesce(amounts[list_position(types, 'FIRST_QUARTILES')], 0) AS first_quartiles,
        coalesce(amounts[list_position(types, 'IMPRESSIONS')], 0) AS impressions,
        coalesce(amounts[list_position(types, 'MIDPOINTS')], 0) AS midpoints,
        coalesce(amounts[list_position(types, 'SPEND')], 0) AS spend,
        coalesce(amounts[list_position(types, 'VIDEO_VIEWS')], 0) AS video_views,
        coalesce(amounts[list_position(types, 'THIRD_QUARTILES')], 0) AS third_quartiles,
        coalesce(amounts[list_position(types, 'LEADS')], 0) AS leads,
        coalesce(amounts[list_position(types, 'STARTS')], 0) AS starts,
        coalesce(amounts[list_position(types, 'PURCHASES')], 0) AS purchases,
        coalesce(amounts[list_position(types, 'REVENUE')], 0) AS revenue,
        coalesce(amounts[list_position(types, 'PAGE_VIEWS')], 0) AS page_views,
        coalesce(amounts[list_position(types, 'ADD_TO_CART')], 0) AS add_to_cart,
        coalesce(amounts[list_position(types, 'COMPLETES')], 0) AS completes,
        coalesce(amounts[list_position(types, 'START_CHECKOUT')], 0) AS start_checkout,
        coalesce(amounts[list_position(types, 'SIGN_UPS')], 0) AS sign_ups,
        coalesce(amounts[list_position(types, 'PRODUCTS')], 0) AS products,
        row_number() OVER (
            PARTITION BY stream_name, entity_id, start_time, end_time
            ORDER BY fetched_at DESC, record_id DESC
        ) AS recency
    FROM report_log
    WHERE entity_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
), ad_days AS (
    SELECT * FROM report_versions WHERE stream_type = 'AD' AND recency = 1
), campaign_days AS (
    SELECT *, entity_id AS campaign_id FROM report_versions
    WHERE stream_type = 'CAMPAIGN' AND recency = 1
), linked_ad_days AS (
    SELECT d.*, a.ad_set_id, s.campaign_id, s.asset_format, c.objective, o.currency_code
    FROM ad_days d
    LEFT JOIN ads a ON a.id = d.entity_id
    LEFT JOIN ad_sets s ON s.id = a.ad_set_id
    LEFT JOIN campaigns c ON c.id = s.campaign_id
    LEFT JOIN accounts o ON o.id = d.account_id
), target_items AS (
    SELECT id AS ad_set_id, list_name,
        unnest(items) AS target_value, generate_subscripts(items, 1) - 1 AS position
    FROM (SELECT id, targets.* FROM ad_sets)
    UNPIVOT (items FOR list_name IN (
        genders, platforms, placements,
        genre_ids, interest_ids, artist_ids, podcast_episode_topic_ids, playlist_ids
    ))
), run_accounts AS (
    SELECT DISTINCT run_id, started_at, finished_at, trim(part, ' ') AS account_id
    FROM sync_runs, unnest(string_split(ad_account_ids, ',')) AS parts(part)
    WHERE trim(part, ' ') != ''
), run_dates AS (
    SELECT *,
        CASE WHEN start_date IS NULL THEN DATE '2025-01-01'
            WHEN start_date SIMILAR TO '\d{4}-\d{2}-\d{2}' AND start_date >= '0001'
            THEN try_cast(start_date AS DATE)
        END AS window_start,
        CASE WHEN end_date IS NULL THEN DATE '2025-12-31'
            WHEN end_date SIMILAR TO '\d{4}-\d{2}-\d{2}' AND end_date >= '0001'
            THEN try_cast(end_date AS DATE)
        END AS window_end
    FROM sync_runs
), run_windows AS (
    SELECT * FROM run_dates WHERE window_start IS NOT NULL AND window_end IS NOT NULL
)
