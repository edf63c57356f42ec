-- Each run's accounts and window, and the first problem with them.
SELECT run_id, account_count, window_start, window_end,
    if(window_end < window_start, 0, window_end - window_start)::INT AS window_days,
    CASE WHEN account_count = 0 THEN 'no_accounts'
        WHEN window_start IS NULL THEN 'bad_start_date'
        WHEN window_end IS NULL THEN 'bad_end_date'
        WHEN window_days = 0 THEN 'empty_window'
    END AS problem
FROM (
    SELECT *, (SELECT count(*)::INT FROM run_accounts a WHERE a.run_id = r.run_id) AS account_count
    FROM run_dates r
)
