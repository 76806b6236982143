WITH d AS (SELECT DISTINCT ON (record_id) * FROM payroll),
long AS (
    SELECT record_id, 1 AS pos, 'base_salary' AS column_name, base_salary AS raw,
           CASE WHEN isnan(base_salary) THEN NULL ELSE base_salary END AS value
    FROM d
    UNION ALL
    SELECT record_id, 2 AS pos, 'regular_hours' AS column_name, regular_hours AS raw,
           CASE WHEN isnan(regular_hours) THEN NULL ELSE regular_hours END AS value
    FROM d
    UNION ALL
    SELECT record_id, 3 AS pos, 'regular_gross_paid' AS column_name, regular_gross_paid AS raw,
           CASE WHEN isnan(regular_gross_paid) THEN NULL ELSE regular_gross_paid END AS value
    FROM d
    UNION ALL
    SELECT record_id, 4 AS pos, 'ot_hours' AS column_name, ot_hours AS raw,
           CASE WHEN isnan(ot_hours) THEN NULL ELSE ot_hours END AS value
    FROM d
    UNION ALL
    SELECT record_id, 5 AS pos, 'total_ot_paid' AS column_name, total_ot_paid AS raw,
           CASE WHEN isnan(total_ot_paid) THEN NULL ELSE total_ot_paid END AS value
    FROM d
    UNION ALL
    SELECT record_id, 6 AS pos, 'total_other_pay' AS column_name, total_other_pay AS raw,
           CASE WHEN isnan(total_other_pay) THEN NULL ELSE total_other_pay END AS value
    FROM d
),
q AS (
    SELECT column_name, pos, count(value) AS n,
           quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3
    FROM long
    GROUP BY column_name, pos
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
hits AS (
    SELECT DISTINCT l.record_id FROM long l JOIN f USING (column_name)
    WHERE l.raw IS NOT NULL AND (isnan(l.raw) OR l.raw < f.lower OR l.raw > f.upper)
)
SELECT * FROM d WHERE record_id NOT IN (SELECT record_id FROM hits)
