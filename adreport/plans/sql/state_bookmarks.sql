-- How far finished runs have read each stream of each account.
WITH marks AS (
    SELECT stream_name, account_id, run_id, record_id, fetched_at, updated_at AS mark
    FROM entity_log
    UNION ALL
    SELECT stream_name, account_id, run_id, record_id, fetched_at, start_time FROM report_log
), judged AS (
    SELECT *, finished_at IS NOT NULL AS is_done FROM marks LEFT JOIN sync_runs USING (run_id)
)
SELECT stream_name, account_id,
    max(mark) FILTER (is_done) AS bookmark,
    last(run_id ORDER BY fetched_at, record_id) FILTER (is_done) AS last_run_id,
    max(fetched_at) FILTER (is_done) AS last_fetched_at,
    count(*) FILTER (is_done) AS committed_rows,
    count(*) FILTER (NOT is_done) AS pending_rows
FROM judged
GROUP BY ALL
