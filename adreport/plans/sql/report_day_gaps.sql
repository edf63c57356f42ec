-- The missing days between two successive report days of an entity.
SELECT stream_name, entity_id, day + 1 AS gap_start, next_day - 1 AS gap_end,
    (next_day - day - 1)::INT AS gap_days
FROM (
    SELECT *, lead(day) OVER (PARTITION BY stream_name, entity_id ORDER BY day) AS next_day
    FROM report_versions WHERE day >= '2025-01-01' AND day < '2025-12-31'
)
WHERE next_day > day + 1
