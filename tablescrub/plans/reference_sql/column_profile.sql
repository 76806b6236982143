SELECT 'record_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE record_id IS NULL) AS nulls,
       0 AS nans, count(DISTINCT record_id) AS distinct_values, min(CASE WHEN isnan(CAST(record_id AS DOUBLE)) THEN NULL ELSE CAST(record_id AS DOUBLE) END) AS min_value, max(CASE WHEN isnan(CAST(record_id AS DOUBLE)) THEN NULL ELSE CAST(record_id AS DOUBLE) END) AS max_value
FROM payroll
UNION ALL
SELECT 'delivery_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE delivery_id IS NULL) AS nulls,
       0 AS nans, count(DISTINCT delivery_id) AS distinct_values, min(CASE WHEN isnan(CAST(delivery_id AS DOUBLE)) THEN NULL ELSE CAST(delivery_id AS DOUBLE) END) AS min_value, max(CASE WHEN isnan(CAST(delivery_id AS DOUBLE)) THEN NULL ELSE CAST(delivery_id AS DOUBLE) END) AS max_value
FROM payroll
UNION ALL
SELECT 'fiscal_year' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE fiscal_year IS NULL) AS nulls,
       0 AS nans, count(DISTINCT fiscal_year) AS distinct_values, min(CASE WHEN isnan(CAST(fiscal_year AS DOUBLE)) THEN NULL ELSE CAST(fiscal_year AS DOUBLE) END) AS min_value, max(CASE WHEN isnan(CAST(fiscal_year AS DOUBLE)) THEN NULL ELSE CAST(fiscal_year AS DOUBLE) END) AS max_value
FROM payroll
UNION ALL
SELECT 'payroll_number' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE payroll_number IS NULL) AS nulls,
       0 AS nans, count(DISTINCT payroll_number) AS distinct_values, min(CASE WHEN isnan(CAST(payroll_number AS DOUBLE)) THEN NULL ELSE CAST(payroll_number AS DOUBLE) END) AS min_value, max(CASE WHEN isnan(CAST(payroll_number AS DOUBLE)) THEN NULL ELSE CAST(payroll_number AS DOUBLE) END) AS max_value
FROM payroll
UNION ALL
SELECT 'agency_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE agency_name IS NULL) AS nulls,
       0 AS nans, count(DISTINCT agency_name) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value
FROM payroll
UNION ALL
SELECT 'last_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE last_name IS NULL) AS nulls,
       0 AS nans, count(DISTINCT last_name) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value
FROM payroll
UNION ALL
SELECT 'first_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE first_name IS NULL) AS nulls,
       0 AS nans, count(DISTINCT first_name) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value
FROM payroll
UNION ALL
SELECT 'mid_init' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE mid_init IS NULL) AS nulls,
       0 AS nans, count(DISTINCT mid_init) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value
FROM payroll
UNION ALL
SELECT 'agency_start_date' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE agency_start_date IS NULL) AS nulls,
       0 AS nans, count(DISTINCT agency_start_date) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value
FROM payroll
UNION ALL
SELECT 'work_location_borough' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE work_location_borough IS NULL) AS nulls,
       0 AS nans, count(DISTINCT work_location_borough) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value
FROM payroll
UNION ALL
SELECT 'title_description' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE title_description IS NULL) AS nulls,
       0 AS nans, count(DISTINCT title_description) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value
FROM payroll
UNION ALL
SELECT 'leave_status_as_of_june_30' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE leave_status_as_of_june_30 IS NULL) AS nulls,
       0 AS nans, count(DISTINCT leave_status_as_of_june_30) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value
FROM payroll
UNION ALL
SELECT 'base_salary' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE base_salary IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(base_salary)) AS nans, count(DISTINCT CASE WHEN base_salary = 0 THEN 0.0 ELSE base_salary END) AS distinct_values, min(CASE WHEN isnan(CAST(base_salary AS DOUBLE)) THEN NULL ELSE CAST(base_salary AS DOUBLE) END) AS min_value, max(CASE WHEN isnan(CAST(base_salary AS DOUBLE)) THEN NULL ELSE CAST(base_salary AS DOUBLE) END) AS max_value
FROM payroll
UNION ALL
SELECT 'pay_basis' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE pay_basis IS NULL) AS nulls,
       0 AS nans, count(DISTINCT pay_basis) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value
FROM payroll
UNION ALL
SELECT 'regular_hours' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE regular_hours IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(regular_hours)) AS nans, count(DISTINCT CASE WHEN regular_hours = 0 THEN 0.0 ELSE regular_hours END) AS distinct_values, min(CASE WHEN isnan(CAST(regular_hours AS DOUBLE)) THEN NULL ELSE CAST(regular_hours AS DOUBLE) END) AS min_value, max(CASE WHEN isnan(CAST(regular_hours AS DOUBLE)) THEN NULL ELSE CAST(regular_hours AS DOUBLE) END) AS max_value
FROM payroll
UNION ALL
SELECT 'regular_gross_paid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE regular_gross_paid IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(regular_gross_paid)) AS nans, count(DISTINCT CASE WHEN regular_gross_paid = 0 THEN 0.0 ELSE regular_gross_paid END) AS distinct_values, min(CASE WHEN isnan(CAST(regular_gross_paid AS DOUBLE)) THEN NULL ELSE CAST(regular_gross_paid AS DOUBLE) END) AS min_value, max(CASE WHEN isnan(CAST(regular_gross_paid AS DOUBLE)) THEN NULL ELSE CAST(regular_gross_paid AS DOUBLE) END) AS max_value
FROM payroll
UNION ALL
SELECT 'ot_hours' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ot_hours IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(ot_hours)) AS nans, count(DISTINCT CASE WHEN ot_hours = 0 THEN 0.0 ELSE ot_hours END) AS distinct_values, min(CASE WHEN isnan(CAST(ot_hours AS DOUBLE)) THEN NULL ELSE CAST(ot_hours AS DOUBLE) END) AS min_value, max(CASE WHEN isnan(CAST(ot_hours AS DOUBLE)) THEN NULL ELSE CAST(ot_hours AS DOUBLE) END) AS max_value
FROM payroll
UNION ALL
SELECT 'total_ot_paid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE total_ot_paid IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(total_ot_paid)) AS nans, count(DISTINCT CASE WHEN total_ot_paid = 0 THEN 0.0 ELSE total_ot_paid END) AS distinct_values, min(CASE WHEN isnan(CAST(total_ot_paid AS DOUBLE)) THEN NULL ELSE CAST(total_ot_paid AS DOUBLE) END) AS min_value, max(CASE WHEN isnan(CAST(total_ot_paid AS DOUBLE)) THEN NULL ELSE CAST(total_ot_paid AS DOUBLE) END) AS max_value
FROM payroll
UNION ALL
SELECT 'total_other_pay' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE total_other_pay IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(total_other_pay)) AS nans, count(DISTINCT CASE WHEN total_other_pay = 0 THEN 0.0 ELSE total_other_pay END) AS distinct_values, min(CASE WHEN isnan(CAST(total_other_pay AS DOUBLE)) THEN NULL ELSE CAST(total_other_pay AS DOUBLE) END) AS min_value, max(CASE WHEN isnan(CAST(total_other_pay AS DOUBLE)) THEN NULL ELSE CAST(total_other_pay AS DOUBLE) END) AS max_value
FROM payroll
UNION ALL
SELECT 'published_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE published_at IS NULL) AS nulls,
       0 AS nans, count(DISTINCT published_at) AS distinct_values, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value
FROM payroll
