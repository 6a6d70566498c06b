-- Six forecasts of (1,0,0)(1,0,0,12) with phi 0.5 and seasonal phi 0.4, each built on the earlier ones.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY revision DESC, loaded_at DESC) AS rn
        FROM credit_contracts) WHERE rn = 1
), demand AS (
    SELECT c.municipality_id, CAST(date_trunc('month', c.signed_on) AS DATE) AS Date_event
    FROM cur c JOIN (SELECT DISTINCT municipality_id FROM municipalities) m USING (municipality_id)
    WHERE c.status <> 'cancelled' AND c.signed_on BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
), monthly AS (
    SELECT municipality_id, Date_event, count(*) AS q FROM demand GROUP BY ALL
), cal AS (
    SELECT i + 1 AS t, CAST(DATE '2022-01-01' + INTERVAL (i) MONTH AS DATE) AS Date_event FROM range(36) r(i)
), series AS (
    SELECT k.municipality_id, list(CAST(coalesce(m.q, 0) AS DOUBLE) ORDER BY cal.t) AS y
    FROM (SELECT DISTINCT municipality_id FROM monthly) k CROSS JOIN cal
    LEFT JOIN monthly m ON m.municipality_id = k.municipality_id AND m.Date_event = cal.Date_event
    GROUP BY k.municipality_id
), f1 AS (
    SELECT municipality_id, list_append(y, 0.5 * y[36] + 0.4 * y[25] - 0.2 * y[24]) AS y FROM series
), f2 AS (SELECT municipality_id, list_append(y, 0.5 * y[37] + 0.4 * y[26] - 0.2 * y[25]) AS y FROM f1
), f3 AS (SELECT municipality_id, list_append(y, 0.5 * y[38] + 0.4 * y[27] - 0.2 * y[26]) AS y FROM f2
), f4 AS (SELECT municipality_id, list_append(y, 0.5 * y[39] + 0.4 * y[28] - 0.2 * y[27]) AS y FROM f3
), f5 AS (SELECT municipality_id, list_append(y, 0.5 * y[40] + 0.4 * y[29] - 0.2 * y[28]) AS y FROM f4
), f6 AS (SELECT municipality_id, list_append(y, 0.5 * y[41] + 0.4 * y[30] - 0.2 * y[29]) AS y FROM f5)
SELECT municipality_id, CAST(h AS INTEGER) AS step, CAST(DATE '2024-12-01' + INTERVAL (h) MONTH AS DATE) AS Date_event,
       y[36 + h] AS forecast
FROM f6, range(1, 7) r(h)
