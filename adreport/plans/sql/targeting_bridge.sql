-- Each distinct value of each targeting list of a current ad set.
SELECT ad_set_id, list_name, target_value,
    min(position)::INT AS first_position, count(*)::INT AS mentions
FROM target_items WHERE target_value IS NOT NULL
GROUP BY ALL
