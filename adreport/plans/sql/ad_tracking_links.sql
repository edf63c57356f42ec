-- The tracking links of current ads with their scheme and host.
SELECT id AS ad_id, (number - 1)::INT AS position, account_id,
    link.measurement_partner, link.url,
    nullif(lower(regexp_extract(link.url, '^([A-Za-z]+)://', 1)), '') AS scheme,
    nullif(translate(
        regexp_extract(link.url, '^[A-Za-z]+://(?:[^/?#]*@)?([^/?#]*?)(?::\d*)?(?:[/?#]|$)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '') AS host,
    scheme IS NOT DISTINCT FROM 'https' AS is_secure
FROM ads, unnest(third_party_tracking) WITH ORDINALITY AS links(link, number)
