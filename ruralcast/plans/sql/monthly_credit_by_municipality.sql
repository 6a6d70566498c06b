-- Demand contracts (current, not cancelled, signed in the study period, known municipality) per municipality and month.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY revision DESC, loaded_at DESC) AS rn
        FROM credit_contracts) WHERE rn = 1
), demand AS (
    SELECT c.municipality_id, m.state, CAST(date_trunc('month', c.signed_on) AS DATE) AS Date_event, c.amount
    FROM cur c JOIN (SELECT DISTINCT municipality_id, state FROM municipalities) m USING (municipality_id)
    WHERE c.status <> 'cancelled' AND c.signed_on BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
)
SELECT municipality_id, Date_event, CAST(count(*) AS BIGINT) AS Qty_credit,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS Value_credit
FROM demand GROUP BY municipality_id, Date_event
