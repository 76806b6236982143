WITH pairs AS (
    SELECT payroll_number, agency_name, count(*) AS cnt
    FROM payroll
    WHERE payroll_number IS NOT NULL AND agency_name IS NOT NULL
    GROUP BY payroll_number, agency_name
)
SELECT payroll_number, count(*) AS labels, sum(cnt) AS n_rows,
       arg_min(agency_name, (-cnt, agency_name)) AS top_label, max(cnt) AS top_rows
FROM pairs
GROUP BY payroll_number
HAVING count(*) >= 2
