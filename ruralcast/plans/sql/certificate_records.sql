-- One row per issue, issue date read as dd/MM/yyyy or else yyyy-MM-dd.
WITH one AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY issue_id) AS rn FROM certificate_issues) WHERE rn = 1
)
SELECT issue_id,
       coalesce(
           CASE WHEN regexp_full_match(trim(issue_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(issue_date), '%d/%m/%Y') AS DATE) END,
           CASE WHEN regexp_full_match(trim(issue_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(issue_date), '%Y-%m-%d') AS DATE) END) AS issue_on,
       state, issuer, certificates, value, registered_at
FROM one
