-- Parent ids that only children have, and parents that no child refers to.
WITH parents(relation, parent_id) AS (
    SELECT 'account_campaign', id FROM accounts
    UNION ALL SELECT 'campaign_ad_set', id FROM campaigns
    UNION ALL SELECT 'ad_set_ad', id FROM ad_sets
    UNION ALL SELECT 'campaign_report', id FROM campaigns
    UNION ALL SELECT 'ad_report', id FROM ads
), children(relation, parent_id) AS (
    SELECT 'account_campaign', account_id FROM campaigns
    UNION ALL SELECT 'campaign_ad_set', campaign_id FROM ad_sets
    UNION ALL SELECT 'ad_set_ad', ad_set_id FROM ads
    UNION ALL SELECT 'campaign_report', entity_id FROM campaign_days
    UNION ALL SELECT 'ad_report', entity_id FROM ad_days
)
SELECT relation, 'no_parent' AS problem, parent_id, count(*) AS child_rows
FROM children ANTI JOIN parents USING (relation, parent_id)
GROUP BY ALL
UNION ALL
SELECT relation, 'no_children', parent_id, 0
FROM parents ANTI JOIN children USING (relation, parent_id)
