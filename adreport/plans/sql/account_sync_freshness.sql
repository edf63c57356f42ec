-- Each account's last finished run, and the runs after it.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY started_at, run_id) AS number
    FROM run_accounts
), per_account AS (
    SELECT account_id, count(*) AS run_count,
        arg_max(run_id, number) FILTER (finished_at IS NOT NULL) AS last_run_id,
        arg_max(finished_at, number) FILTER (finished_at IS NOT NULL) AS last_finished_at,
        count(*) - coalesce(max(number) FILTER (finished_at IS NOT NULL), 0) AS unfinished_since
    FROM numbered GROUP BY ALL
)
SELECT *,
    last_finished_at IS NULL
        OR last_finished_at + INTERVAL 168 HOURS < (SELECT max(started_at) FROM sync_runs)
        AS is_stale
FROM per_account
