SELECT DISTINCT * FROM payroll
