WITH d AS (SELECT DISTINCT ON (record_id) * FROM payroll),
v AS (SELECT * FROM d WHERE base_salary IS NOT NULL AND NOT isnan(base_salary) AND regular_hours IS NOT NULL AND NOT isnan(regular_hours) AND regular_gross_paid IS NOT NULL AND NOT isnan(regular_gross_paid) AND ot_hours IS NOT NULL AND NOT isnan(ot_hours) AND total_ot_paid IS NOT NULL AND NOT isnan(total_ot_paid) AND total_other_pay IS NOT NULL AND NOT isnan(total_other_pay)),
r AS (SELECT min(base_salary) AS base_salary_min, max(base_salary) AS base_salary_max, min(regular_hours) AS regular_hours_min, max(regular_hours) AS regular_hours_max, min(regular_gross_paid) AS regular_gross_paid_min, max(regular_gross_paid) AS regular_gross_paid_max, min(ot_hours) AS ot_hours_min, max(ot_hours) AS ot_hours_max, min(total_ot_paid) AS total_ot_paid_min, max(total_ot_paid) AS total_ot_paid_max, min(total_other_pay) AS total_other_pay_min, max(total_other_pay) AS total_other_pay_max FROM v),
prepared AS (
    SELECT v.record_id, v.pay_basis,
           [round_even(CASE WHEN v.base_salary IS NULL THEN NULL WHEN r.base_salary_max = r.base_salary_min THEN 0.5 ELSE (v.base_salary - r.base_salary_min) / (r.base_salary_max - r.base_salary_min) END * 100000, 0) / 100000, round_even(CASE WHEN v.regular_hours IS NULL THEN NULL WHEN r.regular_hours_max = r.regular_hours_min THEN 0.5 ELSE (v.regular_hours - r.regular_hours_min) / (r.regular_hours_max - r.regular_hours_min) END * 100000, 0) / 100000, round_even(CASE WHEN v.regular_gross_paid IS NULL THEN NULL WHEN r.regular_gross_paid_max = r.regular_gross_paid_min THEN 0.5 ELSE (v.regular_gross_paid - r.regular_gross_paid_min) / (r.regular_gross_paid_max - r.regular_gross_paid_min) END * 100000, 0) / 100000, round_even(CASE WHEN v.ot_hours IS NULL THEN NULL WHEN r.ot_hours_max = r.ot_hours_min THEN 0.5 ELSE (v.ot_hours - r.ot_hours_min) / (r.ot_hours_max - r.ot_hours_min) END * 100000, 0) / 100000, round_even(CASE WHEN v.total_ot_paid IS NULL THEN NULL WHEN r.total_ot_paid_max = r.total_ot_paid_min THEN 0.5 ELSE (v.total_ot_paid - r.total_ot_paid_min) / (r.total_ot_paid_max - r.total_ot_paid_min) END * 100000, 0) / 100000, round_even(CASE WHEN v.total_other_pay IS NULL THEN NULL WHEN r.total_other_pay_max = r.total_other_pay_min THEN 0.5 ELSE (v.total_other_pay - r.total_other_pay_min) / (r.total_other_pay_max - r.total_other_pay_min) END * 100000, 0) / 100000] AS features
    FROM v, r
),
grouped AS (
    SELECT record_id, features,
           CASE pay_basis WHEN 'per Annum' THEN 0 WHEN 'per Hour' THEN 1 WHEN 'per Day' THEN 2
                          WHEN 'Prorated Annual' THEN 3 END AS g
    FROM prepared
),
centres AS (
    SELECT g, avg(features[1]) AS c1, avg(features[2]) AS c2, avg(features[3]) AS c3, avg(features[4]) AS c4, avg(features[5]) AS c5, avg(features[6]) AS c6, count(*) AS cnt
    FROM grouped WHERE g IS NOT NULL GROUP BY g
),
dist AS (
    SELECT x.record_id, x.g, x.features,
           sqrt((x.features[1] - c.c1) * (x.features[1] - c.c1) + (x.features[2] - c.c2) * (x.features[2] - c.c2) + (x.features[3] - c.c3) * (x.features[3] - c.c3) + (x.features[4] - c.c4) * (x.features[4] - c.c4) + (x.features[5] - c.c5) * (x.features[5] - c.c5) + (x.features[6] - c.c6) * (x.features[6] - c.c6)) AS d
    FROM grouped x JOIN centres c USING (g)
),
stats AS (
    SELECT g, count(*) AS cnt,
           sum(features[1] * features[1] + features[2] * features[2] + features[3] * features[3] + features[4] * features[4] + features[5] * features[5] + features[6] * features[6]) AS n2sum,
           sum(features[1]) AS s1, sum(features[2]) AS s2, sum(features[3]) AS s3, sum(features[4]) AS s4, sum(features[5]) AS s5, sum(features[6]) AS s6
    FROM grouped WHERE g IS NOT NULL GROUP BY g
),
per AS (
    SELECT x.record_id, x.g AS own, s.g AS other, s.cnt,
           (x.features[1] * x.features[1] + x.features[2] * x.features[2] + x.features[3] * x.features[3] + x.features[4] * x.features[4] + x.features[5] * x.features[5] + x.features[6] * x.features[6])
           - 2 * (x.features[1] * s.s1 + x.features[2] * s.s2 + x.features[3] * s.s3 + x.features[4] * s.s4 + x.features[5] * s.s5 + x.features[6] * s.s6) / s.cnt
           + s.n2sum / s.cnt AS msq
    FROM grouped x CROSS JOIN stats s
    WHERE x.g IS NOT NULL
),
ab AS (
    SELECT record_id,
           max(CASE WHEN other = own THEN cnt END) AS size,
           max(CASE WHEN other = own THEN (CASE WHEN cnt = 1 THEN 0 ELSE msq * cnt / (cnt - 1.0) END) END) AS a,
           min(CASE WHEN other <> own THEN msq END) AS b
    FROM per GROUP BY record_id
)
SELECT CASE WHEN (SELECT count(*) FROM stats) < 2 THEN NULL
            ELSE avg(CASE WHEN size <= 1 OR greatest(a, b) <= 0 THEN 0 ELSE (b - a) / greatest(a, b) END) END AS silhouette,
       count(*) AS records,
       (SELECT count(*) FROM stats) AS groups
FROM ab
