-- One row for each frequency cap, conversion event and age range of a current ad set.
SELECT id AS ad_set_id, 'frequency_caps' AS child, (number - 1)::INT AS position, item.*
FROM ad_sets, unnest(frequency_caps) WITH ORDINALITY AS items(item, number)
UNION ALL BY NAME
SELECT id AS ad_set_id, 'conversion_events' AS child, (number - 1)::INT AS position, item.*
FROM ad_sets, unnest(promotion.conversion_events) WITH ORDINALITY AS items(item, number)
UNION ALL BY NAME
SELECT id AS ad_set_id, 'age_ranges' AS child, (number - 1)::INT AS position,
    item.min AS age_min, item.max AS age_max
FROM ad_sets, unnest(targets.age_ranges) WITH ORDINALITY AS items(item, number)
