-- Data lines with a wrong field count, a bad date, or otherwise an unreadable value.
WITH lines AS (
    SELECT sheet, line_no, regexp_replace(line, '\r$', '') AS line FROM indicator_sheets
), kept AS (
    SELECT * FROM lines WHERE line <> ''
), hdr AS (
    SELECT sheet, string_split(regexp_replace(line, '^\x{FEFF}', ''), ',') AS names FROM kept WHERE line_no = 1
), body AS (
    SELECT k.sheet, k.line_no, k.line, string_split(k.line, ',') AS fields, h.names
    FROM kept k JOIN hdr h USING (sheet) WHERE k.line_no > 1
), checked AS (
    SELECT *, len(fields) <> len(names) AS bad_count,
           NOT (regexp_full_match(trim(fields[1]), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                AND try_strptime(trim(fields[1]), '%d/%m/%Y') IS NOT NULL) AS bad_date,
           len(list_filter(fields[2:], lambda x: NOT regexp_full_match(trim(x), '-?[0-9]+(\.[0-9]+)?'))) > 0 AS bad_value
    FROM body
)
SELECT sheet, line_no, 'field_count' AS reason, line FROM checked WHERE bad_count
UNION ALL SELECT sheet, line_no, 'bad_date', line FROM checked WHERE bad_date
UNION ALL SELECT sheet, line_no, 'bad_value', line FROM checked WHERE NOT bad_count AND NOT bad_date AND bad_value
