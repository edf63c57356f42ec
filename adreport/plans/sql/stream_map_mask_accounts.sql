-- Account records with the tax id hashed and the address cut down to its city.
SELECT DISTINCT record_id, id, currency_code, name AS account_name,
    billing_address.city AS billing_city,
    sha256(tax_id) AS tax_id_hash,
    coalesce(status = 'ACTIVE', false) AS is_active
FROM account_records
