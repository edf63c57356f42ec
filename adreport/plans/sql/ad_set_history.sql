-- The periods for which an ad set's status, bid and budget stayed the same.
WITH observations AS (
    SELECT id AS ad_set_id, fetched_at, {
        status: status, delivery: delivery, bid_micro_amount: bid_micro_amount,
        budget_micro_amount: budget.micro_amount, budget_type: budget.type
    } AS state
    FROM ad_set_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY record_id DESC) = 1
), changes AS (
    FROM observations
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ad_set_id ORDER BY fetched_at)
), versions AS (
    SELECT ad_set_id, (row_number() OVER by_time)::INT AS version_no, state.*,
        fetched_at AS valid_from, lead(fetched_at) OVER by_time AS valid_to
    FROM changes
    WINDOW by_time AS (PARTITION BY ad_set_id ORDER BY fetched_at)
)
SELECT *, (
    SELECT count(*) FROM observations o
    WHERE o.ad_set_id = v.ad_set_id AND fetched_at >= valid_from
        AND (valid_to IS NULL OR fetched_at < valid_to)
) AS observations
FROM versions v
