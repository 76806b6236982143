WITH d AS (SELECT DISTINCT ON (record_id) * FROM payroll),
v AS (SELECT * FROM d WHERE base_salary IS NOT NULL AND NOT isnan(base_salary) AND regular_hours IS NOT NULL AND NOT isnan(regular_hours) AND regular_gross_paid IS NOT NULL AND NOT isnan(regular_gross_paid) AND ot_hours IS NOT NULL AND NOT isnan(ot_hours) AND total_ot_paid IS NOT NULL AND NOT isnan(total_ot_paid) AND total_other_pay IS NOT NULL AND NOT isnan(total_other_pay)),
r AS (SELECT min(base_salary) AS base_salary_min, max(base_salary) AS base_salary_max, min(regular_hours) AS regular_hours_min, max(regular_hours) AS regular_hours_max, min(regular_gross_paid) AS regular_gross_paid_min, max(regular_gross_paid) AS regular_gross_paid_max, min(ot_hours) AS ot_hours_min, max(ot_hours) AS ot_hours_max, min(total_ot_paid) AS total_ot_paid_min, max(total_ot_paid) AS total_ot_paid_max, min(total_other_pay) AS total_other_pay_min, max(total_other_pay) AS total_other_pay_max FROM v),
prepared AS (
    SELECT v.record_id, v.pay_basis,
           [round_even(CASE WHEN v.base_salary IS NULL THEN NULL WHEN r.base_salary_max = r.base_salary_min THEN 0.5 ELSE (v.base_salary - r.base_salary_min) / (r.base_salary_max - r.base_salary_min) END * 100000, 0) / 100000, round_even(CASE WHEN v.regular_hours IS NULL THEN NULL WHEN r.regular_hours_max = r.regular_hours_min THEN 0.5 ELSE (v.regular_hours - r.regular_hours_min) / (r.regular_hours_max - r.regular_hours_min) END * 100000, 0) / 100000, round_even(CASE WHEN v.regular_gross_paid IS NULL THEN NULL WHEN r.regular_gross_paid_max = r.regular_gross_paid_min THEN 0.5 ELSE (v.regular_gross_paid - r.regular_gross_paid_min) / (r.regular_gross_paid_max - r.regular_gross_paid_min) END * 100000, 0) / 100000, round_even(CASE WHEN v.ot_hours IS NULL THEN NULL WHEN r.ot_hours_max = r.ot_hours_min THEN 0.5 ELSE (v.ot_hours - r.ot_hours_min) / (r.ot_hours_max - r.ot_hours_min) END * 100000, 0) / 100000, round_even(CASE WHEN v.total_ot_paid IS NULL THEN NULL WHEN r.total_ot_paid_max = r.total_ot_paid_min THEN 0.5 ELSE (v.total_ot_paid - r.total_ot_paid_min) / (r.total_ot_paid_max - r.total_ot_paid_min) END * 100000, 0) / 100000, round_even(CASE WHEN v.total_other_pay IS NULL THEN NULL WHEN r.total_other_pay_max = r.total_other_pay_min THEN 0.5 ELSE (v.total_other_pay - r.total_other_pay_min) / (r.total_other_pay_max - r.total_other_pay_min) END * 100000, 0) / 100000] AS features
    FROM v, r
)
SELECT record_id, features FROM prepared
