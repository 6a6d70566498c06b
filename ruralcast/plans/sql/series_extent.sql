-- Length, date range, value range and month count of every observed series.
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
)
SELECT series_id, CAST(count(*) AS BIGINT) AS n_obs, min(obs_date) AS first_date, max(obs_date) AS last_date,
       min(value) AS min_value, max(value) AS max_value,
       CAST(count(DISTINCT date_trunc('month', obs_date)) AS BIGINT) AS n_months
FROM obs GROUP BY series_id
