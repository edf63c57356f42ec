-- The figures of settled ad days at each early age, against their final figures.
WITH aged AS (
    SELECT *, ((fetched_at AT TIME ZONE 'UTC')::DATE - day)::INT AS age_days,
        unnest(['IMPRESSIONS', 'CLICKS', 'PAGE_VIEWS', 'LEADS', 'SIGN_UPS', 'PURCHASES'])
            AS field_type,
        unnest([impressions, clicks, page_views, leads, sign_ups, purchases]) AS figure
    FROM report_versions WHERE stream_type = 'AD'
), early AS (
    FROM aged WHERE age_days BETWEEN 1 AND 7
    QUALIFY recency = min(recency) OVER (PARTITION BY entity_id, start_time, end_time, age_days)
)
SELECT e.age_days, field_type, count(*) AS key_count,
    sum(e.figure)::DOUBLE AS early_total, sum(f.figure)::DOUBLE AS final_total,
    early_total / nullif(final_total, 0) AS completeness
FROM early e JOIN aged f USING (entity_id, start_time, end_time, field_type)
WHERE f.recency = 1 AND f.age_days > 7
GROUP BY e.age_days, field_type
