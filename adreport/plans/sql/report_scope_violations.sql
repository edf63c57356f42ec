-- Every way in which a logged report row differs from what its request asked for.
WITH judged AS (
    SELECT r.*, start_time AT TIME ZONE 'UTC' AS begins, unnest([
        if(entity_id IS NULL OR start_time IS NULL OR end_time IS NULL, 'null_key', NULL),
        if(r.entity_type IS DISTINCT FROM stream_type, 'wrong_entity_type', NULL),
        if(entity_id IS NOT NULL AND parent_id IS DISTINCT FROM entity_id, 'not_requested', NULL),
        if(entity_id IS NOT NULL AND p.id IS NULL, 'unlisted_parent', NULL),
        if(w.run_id IS NULL, 'no_window', NULL),
        if(begins < window_start OR begins >= window_end, 'outside_window', NULL),
        if(end_time IS NOT NULL
            AND (begins != begins::DATE OR end_time != start_time + INTERVAL 24 HOURS),
            'not_one_day', NULL)
    ]) AS rule
    FROM report_log r
    LEFT JOIN run_windows w ON w.run_id = r.run_id
    LEFT JOIN listed_parents p ON p.run_id = r.run_id AND p.account_id = r.account_id
        AND p.entity_type = stream_type AND p.id = entity_id
)
SELECT stream_name, record_id, rule, if(rule = 'not_one_day', 'warning', 'error') AS severity,
    run_id, entity_id
FROM judged WHERE rule IS NOT NULL
