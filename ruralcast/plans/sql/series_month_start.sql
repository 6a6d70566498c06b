-- Each daily catalog series on every month start of the study period: day 1, else day 3, else NULL.
WITH obs AS (
    WITH ok AS (
        SELECT fetch_id, series_id, requested_at, payload FROM series_payloads
        WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'ARRAY'
    ), elems AS (
        SELECT fetch_id, series_id, requested_at, i + 1 AS position,
               json_extract_string(payload, '$[' || i || '].data') AS data,
               trim(json_extract_string(payload, '$[' || i || '].valor')) AS valor
        FROM ok, range(CAST(json_array_length(payload) AS BIGINT)) t(i)
    ), cand AS (
        SELECT series_id, fetch_id, requested_at, position,
               CAST(try_strptime(data, '%d/%m/%Y') AS DATE) AS obs_date, CAST(valor AS DOUBLE) AS value
        FROM elems
        WHERE regexp_full_match(data, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(data, '%d/%m/%Y') IS NOT NULL
          AND regexp_full_match(valor, '-?[0-9]+(\.[0-9]+)?')
    )
    SELECT series_id, obs_date, value, fetch_id FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, obs_date
                                     ORDER BY requested_at DESC, fetch_id DESC, position DESC) AS rn FROM cand)
    WHERE rn = 1
), daily AS (
    SELECT DISTINCT series_id FROM series_catalog WHERE frequency = 'D'
), cal AS (
    SELECT CAST(DATE '2022-01-01' + INTERVAL (i) MONTH AS DATE) AS Date_event FROM range(36) t(i)
)
SELECT d.series_id, cal.Date_event, coalesce(o1.value, o3.value) AS value,
       CAST(CASE WHEN o1.value IS NOT NULL THEN 1 WHEN o3.value IS NOT NULL THEN 3 END AS INTEGER) AS source_day
FROM daily d CROSS JOIN cal
LEFT JOIN obs o1 ON o1.series_id = d.series_id AND o1.obs_date = cal.Date_event
LEFT JOIN obs o3 ON o3.series_id = d.series_id AND o3.obs_date = cal.Date_event + INTERVAL 2 DAY
