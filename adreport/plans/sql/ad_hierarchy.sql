-- Every current ad with its ad set, campaign and account.
SELECT a.id AS ad_id, a.name AS ad_name, a.status AS ad_status,
    a.ad_set_id, s.name AS ad_set_name, s.asset_format,
    s.campaign_id, c.name AS campaign_name, c.objective,
    coalesce(a.ad_account_id, a.account_id) AS account_id, o.name AS account_name, o.currency_code,
    s.id IS NOT NULL AND c.id IS NOT NULL AND o.id IS NOT NULL AS is_complete
FROM ads a
LEFT JOIN ad_sets s ON s.id = a.ad_set_id
LEFT JOIN campaigns c ON c.id = s.campaign_id
LEFT JOIN accounts o ON o.id = coalesce(a.ad_account_id, a.account_id)
