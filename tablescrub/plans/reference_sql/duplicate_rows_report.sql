SELECT record_id, any_value(delivery_id) AS delivery_id, count(*) AS copies
FROM payroll
GROUP BY record_id
HAVING count(*) >= 2
