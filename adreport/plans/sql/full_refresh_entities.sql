-- Each account's entities as its latest finished run listed them.
WITH chosen AS (
    SELECT account_id, run_id FROM entity_log JOIN sync_runs USING (run_id)
    WHERE finished_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT stream_name, account_id, id, run_id, record_id, name, status
FROM entity_log JOIN chosen USING (account_id, run_id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stream_name, account_id, id ORDER BY fetched_at DESC, record_id DESC
) = 1
