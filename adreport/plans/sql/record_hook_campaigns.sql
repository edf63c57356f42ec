-- Unarchived campaigns with tidy names, and their number of report rows.
SELECT id, account_id,
    nullif(trim(regexp_replace(name, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS name,
    status,
    (SELECT count(*) FROM campaign_days WHERE entity_id = id) AS report_rows
FROM campaigns
WHERE status IS DISTINCT FROM 'ARCHIVED'
