WITH base AS (SELECT DISTINCT ON (record_id) * FROM payroll),
feed AS (SELECT DISTINCT ON (update_id) * FROM payroll_updates),
win AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT coalesce(w.record_id, b.record_id) AS record_id,
       CASE WHEN w.record_id IS NOT NULL THEN w.fiscal_year ELSE b.fiscal_year END AS fiscal_year,
       CASE WHEN w.record_id IS NOT NULL THEN w.payroll_number ELSE b.payroll_number END AS payroll_number,
       CASE WHEN w.record_id IS NOT NULL THEN w.agency_name ELSE b.agency_name END AS agency_name,
       CASE WHEN w.record_id IS NOT NULL THEN w.last_name ELSE b.last_name END AS last_name,
       CASE WHEN w.record_id IS NOT NULL THEN w.first_name ELSE b.first_name END AS first_name,
       CASE WHEN w.record_id IS NOT NULL THEN w.mid_init ELSE b.mid_init END AS mid_init,
       CASE WHEN w.record_id IS NOT NULL THEN w.agency_start_date ELSE b.agency_start_date END AS agency_start_date,
       CASE WHEN w.record_id IS NOT NULL THEN w.work_location_borough ELSE b.work_location_borough END AS work_location_borough,
       CASE WHEN w.record_id IS NOT NULL THEN w.title_description ELSE b.title_description END AS title_description,
       CASE WHEN w.record_id IS NOT NULL THEN w.leave_status_as_of_june_30 ELSE b.leave_status_as_of_june_30 END AS leave_status_as_of_june_30,
       CASE WHEN w.record_id IS NOT NULL THEN w.base_salary ELSE b.base_salary END AS base_salary,
       CASE WHEN w.record_id IS NOT NULL THEN w.pay_basis ELSE b.pay_basis END AS pay_basis,
       CASE WHEN w.record_id IS NOT NULL THEN w.regular_hours ELSE b.regular_hours END AS regular_hours,
       CASE WHEN w.record_id IS NOT NULL THEN w.regular_gross_paid ELSE b.regular_gross_paid END AS regular_gross_paid,
       CASE WHEN w.record_id IS NOT NULL THEN w.ot_hours ELSE b.ot_hours END AS ot_hours,
       CASE WHEN w.record_id IS NOT NULL THEN w.total_ot_paid ELSE b.total_ot_paid END AS total_ot_paid,
       CASE WHEN w.record_id IS NOT NULL THEN w.total_other_pay ELSE b.total_other_pay END AS total_other_pay,
       w.changed_at
FROM base b FULL OUTER JOIN win w ON b.record_id = w.record_id
WHERE w.record_id IS NULL OR w.op = 'U'
