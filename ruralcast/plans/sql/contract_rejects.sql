-- Every distinct delivery and failed check.
WITH d AS (
    SELECT DISTINCT c.contract_id, c.revision, c.loaded_at, c.municipality_id, c.amount, c.signed_on, c.product,
           c.rate_pct, (c.municipality_id IN (SELECT municipality_id FROM municipalities)) AS known
    FROM credit_contracts c
)
SELECT DISTINCT contract_id, revision, loaded_at, reason FROM (
    SELECT contract_id, revision, loaded_at, 'missing_municipality' AS reason FROM d WHERE municipality_id IS NULL
    UNION ALL SELECT contract_id, revision, loaded_at, 'unknown_municipality' FROM d
        WHERE municipality_id IS NOT NULL AND NOT known
    UNION ALL SELECT contract_id, revision, loaded_at, 'missing_amount' FROM d WHERE amount IS NULL
    UNION ALL SELECT contract_id, revision, loaded_at, 'negative_amount' FROM d WHERE amount < 0
    UNION ALL SELECT contract_id, revision, loaded_at, 'outside_period' FROM d
        WHERE signed_on < DATE '2022-01-01' OR signed_on > DATE '2024-12-31'
    UNION ALL SELECT contract_id, revision, loaded_at, 'missing_product' FROM d
        WHERE product IS NULL OR trim(product) = ''
    UNION ALL SELECT contract_id, revision, loaded_at, 'bad_rate' FROM d WHERE isnan(rate_pct) OR rate_pct < 0
)
