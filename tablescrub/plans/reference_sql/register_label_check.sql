WITH pairs AS (
    SELECT payroll_number, agency_name, count(*) AS n_rows
    FROM payroll
    WHERE payroll_number IS NOT NULL AND agency_name IS NOT NULL
    GROUP BY payroll_number, agency_name
)
SELECT p.payroll_number, p.agency_name, a.agency_name AS official_name, p.n_rows
FROM pairs p LEFT JOIN agencies a ON a.payroll_number = p.payroll_number
WHERE a.agency_name IS NULL OR a.agency_name <> p.agency_name
