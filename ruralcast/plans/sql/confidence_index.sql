-- Confidence-index sheets per state and period, the lowest accepted line winning.
WITH rec AS (
    WITH lines AS (
        SELECT sheet, line_no, regexp_replace(line, '\r$', '') AS line FROM indicator_sheets
    ), kept AS (
        SELECT * FROM lines WHERE line <> ''
    ), hdr AS (
        SELECT sheet, list_transform(string_split(regexp_replace(line, '^\x{FEFF}', ''), ','), lambda x: trim(x)) AS names
        FROM kept WHERE line_no = 1
    ), body AS (
        SELECT k.sheet, k.line_no, string_split(k.line, ',') AS fields, h.names
        FROM kept k JOIN hdr h USING (sheet) WHERE k.line_no > 1
    ), acc AS (
        SELECT *, CAST(try_strptime(trim(fields[1]), '%d/%m/%Y') AS DATE) AS period FROM body
        WHERE len(fields) = len(names) AND regexp_full_match(trim(fields[1]), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
          AND try_strptime(trim(fields[1]), '%d/%m/%Y') IS NOT NULL
    )
    SELECT sheet, line_no, names[j] AS field, period,
           CASE WHEN regexp_full_match(trim(fields[j]), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(fields[j]) AS DOUBLE) END AS value
    FROM acc, range(2, len(names) + 1) t(j)
), lines AS (
    SELECT sheet, line_no, period, max(CASE WHEN lower(field) = 'ice_agro' THEN value END) AS Points_ice
    FROM rec WHERE sheet LIKE 'confidence/%' GROUP BY sheet, line_no, period
)
SELECT regexp_extract(sheet, '^confidence/(.*)\.csv$', 1) AS state, period AS Date_event, min(struct_pack(l := line_no, v := Points_ice)).v AS Points_ice
FROM lines GROUP BY sheet, period
