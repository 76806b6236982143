SELECT agency_name AS value, count(*) AS count
FROM payroll
GROUP BY agency_name
