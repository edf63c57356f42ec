-- The stages of the playback and purchase funnels by ad format and objective.
WITH stages AS (
    SELECT asset_format, objective,
        if(number <= 5, 'playback', 'purchase') AS funnel,
        if(number <= 5, number, number - 5)::INT AS stage_no,
        stage, sum(coalesce(amounts[list_position(types, stage)], 0))::DOUBLE AS total
    FROM (
        SELECT *, unnest(range(1, 10)) AS number, unnest([
            'STARTS', 'FIRST_QUARTILES', 'MIDPOINTS', 'THIRD_QUARTILES', 'COMPLETES',
            'PAGE_VIEWS', 'ADD_TO_CART', 'START_CHECKOUT', 'PURCHASES'
        ]) AS stage
        FROM linked_ad_days
    )
    GROUP BY ALL
)
SELECT *,
    total / nullif(lag(total) OVER by_stage, 0) AS step_rate,
    total / nullif(first(total) OVER by_stage, 0) AS overall_rate
FROM stages
WINDOW by_stage AS (PARTITION BY asset_format, objective, funnel ORDER BY stage_no)
