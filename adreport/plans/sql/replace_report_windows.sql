-- The ad report rows whose day no later run of their account has refreshed.
WITH counted AS (
    SELECT * FROM report_versions JOIN run_windows USING (run_id)
    WHERE stream_type = 'AD' AND finished_at IS NOT NULL
        AND day >= window_start AND day < window_end
), refreshes AS (
    SELECT DISTINCT account_id, started_at, run_id, window_start, window_end FROM counted
)
SELECT account_id, entity_id, start_time, end_time, run_id, record_id,
    stats[list_position(types, 'SPEND')].field_value AS spend
FROM counted c
WHERE NOT EXISTS (
    FROM refreshes r
    WHERE r.account_id = c.account_id AND (r.started_at, r.run_id) > (c.started_at, c.run_id)
        AND c.day >= r.window_start AND c.day < r.window_end
)
QUALIFY row_number() OVER (
    PARTITION BY account_id, entity_id, start_time, end_time
    ORDER BY fetched_at DESC, record_id DESC
) = 1
