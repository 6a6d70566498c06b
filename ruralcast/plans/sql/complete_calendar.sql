-- Every municipality with demand on the 36-month calendar, empty months filled with 0 and 0.00.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY revision DESC, loaded_at DESC) AS rn
        FROM credit_contracts) WHERE rn = 1
), demand AS (
    SELECT c.municipality_id, CAST(date_trunc('month', c.signed_on) AS DATE) AS Date_event, c.amount
    FROM cur c JOIN (SELECT DISTINCT municipality_id FROM municipalities) m USING (municipality_id)
    WHERE c.status <> 'cancelled' AND c.signed_on BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
), monthly AS (
    SELECT municipality_id, Date_event, count(*) AS q, sum(amount) AS v FROM demand GROUP BY ALL
), cal AS (
    SELECT CAST(DATE '2022-01-01' + INTERVAL (i) MONTH AS DATE) AS Date_event FROM range(36) t(i)
)
SELECT k.municipality_id, cal.Date_event, CAST(coalesce(m.q, 0) AS BIGINT) AS Qty_credit,
       CAST(CASE WHEN m.q IS NULL THEN 0 ELSE m.v END AS DECIMAL(28, 2)) AS Value_credit
FROM (SELECT DISTINCT municipality_id FROM monthly) k CROSS JOIN cal
LEFT JOIN monthly m ON m.municipality_id = k.municipality_id AND m.Date_event = cal.Date_event
