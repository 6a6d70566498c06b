-- Observations of daily series, plus a day-1 row copied from day 3 where day 1 is missing.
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
    SELECT o.* FROM obs o WHERE o.series_id IN (SELECT series_id FROM series_catalog WHERE frequency = 'D')
)
SELECT series_id, obs_date, value, false AS added FROM daily
UNION ALL
SELECT d3.series_id, CAST(d3.obs_date - INTERVAL 2 DAY AS DATE), d3.value, true
FROM daily d3
WHERE day(d3.obs_date) = 3 AND NOT EXISTS (
    SELECT 1 FROM daily d1 WHERE d1.series_id = d3.series_id AND d1.obs_date = CAST(d3.obs_date - INTERVAL 2 DAY AS DATE))
