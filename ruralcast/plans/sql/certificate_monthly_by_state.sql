-- Certificate issues of the study period per state and month.
WITH one AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY issue_id) AS rn FROM certificate_issues) WHERE rn = 1
), dated AS (
    SELECT state, certificates, value,
           coalesce(
               CASE WHEN regexp_full_match(trim(issue_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                    THEN CAST(try_strptime(trim(issue_date), '%d/%m/%Y') AS DATE) END,
               CASE WHEN regexp_full_match(trim(issue_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(trim(issue_date), '%Y-%m-%d') AS DATE) END) AS issue_on
    FROM one
)
SELECT state, CAST(date_trunc('month', issue_on) AS DATE) AS Date_event,
       CAST(sum(CAST(certificates AS HUGEINT)) AS DOUBLE) AS Qty_cra,
       CAST(sum(CAST(value AS HUGEINT)) AS DOUBLE) AS Price_cra, CAST(count(*) AS BIGINT) AS n_issues
FROM dated
WHERE state IS NOT NULL AND issue_on BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
GROUP BY ALL
