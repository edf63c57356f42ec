-- The entities that differ between each account's last two finished runs.
WITH pairs AS (
    SELECT account_id, lead(run_id) OVER newest_first AS old_run_id, run_id AS new_run_id
    FROM (SELECT DISTINCT account_id, run_id FROM entity_log) JOIN sync_runs USING (run_id)
    WHERE finished_at IS NOT NULL
    WINDOW newest_first AS (PARTITION BY account_id ORDER BY started_at DESC, run_id DESC)
    QUALIFY row_number() OVER newest_first = 1 AND old_run_id IS NOT NULL
), listed AS (
    SELECT stream_name, account_id, id, old_run_id, new_run_id, run_id, to_json(e) AS fields
    FROM entity_log e JOIN pairs USING (account_id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_name, account_id, id, run_id ORDER BY fetched_at DESC, record_id DESC
    ) = 1
), compared AS (
    SELECT stream_name, account_id, id, old_run_id, new_run_id, o.fields AS was, n.fields AS now
    FROM (FROM listed WHERE run_id = old_run_id) o
    FULL JOIN (FROM listed WHERE run_id = new_run_id) n
    USING (stream_name, account_id, id, old_run_id, new_run_id)
)
SELECT stream_name, account_id, id, old_run_id, new_run_id,
    CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS change,
    if(change = 'changed', array_to_string(list_sort([
        field FOR field IN json_keys(now)
        IF field NOT IN ('record_id', 'run_id', 'fetched_at')
            AND json_extract(was, field) != json_extract(now, field)
    ]), ','), NULL) AS changed_fields
FROM compared
WHERE change != 'changed' OR changed_fields != ''
