-- The listed parents of each run and account in sorted batches of 20.
SELECT run_id, account_id, entity_type, batch_no,
    count(*)::INT AS id_count, string_agg(id, ',' ORDER BY id) AS entity_ids
FROM (
    SELECT *,
        (row_number() OVER (PARTITION BY run_id, account_id, entity_type ORDER BY id) - 1) // 20
            AS batch_no
    FROM listed_parents WHERE id != ''
)
GROUP BY ALL
