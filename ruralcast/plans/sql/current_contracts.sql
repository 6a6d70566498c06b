-- One current row per contract: highest revision, then latest delivery; product trimmed, NFC, lower case.
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY contract_id ORDER BY revision DESC, loaded_at DESC) AS rn,
           count(*) OVER (PARTITION BY contract_id) AS n_deliveries
    FROM credit_contracts
)
SELECT contract_id, revision, municipality_id, signed_on,
       lower(nfc_normalize(trim(product))) AS product, program, purpose, amount, rate_pct, status, loaded_at,
       n_deliveries
FROM ranked
WHERE rn = 1
