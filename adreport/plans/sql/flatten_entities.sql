-- The money and targeting fields of current ad sets as plain columns.
SELECT id, campaign_id, bid_micro_amount,
    (bid_micro_amount * 0.000001)::DECIMAL(19, 6) AS bid_amount,
    budget.micro_amount AS budget__micro_amount,
    (budget.micro_amount * 0.000001)::DECIMAL(19, 6) AS budget__amount,
    budget.type AS budget__type,
    budget.currency AS budget__currency,
    promotion.promotion_goal AS promotion__promotion_goal,
    promotion.promotion_target_id AS promotion__promotion_target_id,
    targets.language AS targets__language,
    targets.geo_targets AS targets__geo_targets,
    targets.platforms AS targets__platforms
FROM ad_sets
