-- For each listed ad set, the part of its run's window that its flight touches.
WITH listed AS (
    SELECT *, start_time AT TIME ZONE 'UTC' AS begins, end_time AT TIME ZONE 'UTC' AS ends
    FROM ad_set_records WHERE id != ''
    QUALIFY row_number() OVER (
        PARTITION BY run_id, account_id, id ORDER BY fetched_at DESC, record_id DESC
    ) = 1
)
SELECT run_id, account_id, id AS entity_id, campaign_id,
    greatest(window_start, begins::DATE) AS report_start,
    least(window_end, if(ends = ends::DATE, ends::DATE, ends::DATE + 1)) AS report_end
FROM listed JOIN run_windows USING (run_id)
WHERE report_start < report_end
