WITH ref AS (SELECT DISTINCT ON (record_id) * FROM payroll WHERE published_at < TIMESTAMP '2023-07-01 00:00:00'),
later AS (SELECT DISTINCT ON (record_id) * FROM payroll WHERE published_at >= TIMESTAMP '2023-07-01 00:00:00'),
ref_long AS (
    SELECT record_id, published_at, 1 AS pos, 'base_salary' AS column_name, base_salary AS raw,
           CASE WHEN isnan(base_salary) THEN NULL ELSE base_salary END AS value
    FROM ref
    UNION ALL
    SELECT record_id, published_at, 2 AS pos, 'regular_hours' AS column_name, regular_hours AS raw,
           CASE WHEN isnan(regular_hours) THEN NULL ELSE regular_hours END AS value
    FROM ref
    UNION ALL
    SELECT record_id, published_at, 3 AS pos, 'regular_gross_paid' AS column_name, regular_gross_paid AS raw,
           CASE WHEN isnan(regular_gross_paid) THEN NULL ELSE regular_gross_paid END AS value
    FROM ref
    UNION ALL
    SELECT record_id, published_at, 4 AS pos, 'ot_hours' AS column_name, ot_hours AS raw,
           CASE WHEN isnan(ot_hours) THEN NULL ELSE ot_hours END AS value
    FROM ref
    UNION ALL
    SELECT record_id, published_at, 5 AS pos, 'total_ot_paid' AS column_name, total_ot_paid AS raw,
           CASE WHEN isnan(total_ot_paid) THEN NULL ELSE total_ot_paid END AS value
    FROM ref
    UNION ALL
    SELECT record_id, published_at, 6 AS pos, 'total_other_pay' AS column_name, total_other_pay AS raw,
           CASE WHEN isnan(total_other_pay) THEN NULL ELSE total_other_pay END AS value
    FROM ref
),
new_long AS (
    SELECT record_id, published_at, 1 AS pos, 'base_salary' AS column_name, base_salary AS raw,
           CASE WHEN isnan(base_salary) THEN NULL ELSE base_salary END AS value
    FROM later
    UNION ALL
    SELECT record_id, published_at, 2 AS pos, 'regular_hours' AS column_name, regular_hours AS raw,
           CASE WHEN isnan(regular_hours) THEN NULL ELSE regular_hours END AS value
    FROM later
    UNION ALL
    SELECT record_id, published_at, 3 AS pos, 'regular_gross_paid' AS column_name, regular_gross_paid AS raw,
           CASE WHEN isnan(regular_gross_paid) THEN NULL ELSE regular_gross_paid END AS value
    FROM later
    UNION ALL
    SELECT record_id, published_at, 4 AS pos, 'ot_hours' AS column_name, ot_hours AS raw,
           CASE WHEN isnan(ot_hours) THEN NULL ELSE ot_hours END AS value
    FROM later
    UNION ALL
    SELECT record_id, published_at, 5 AS pos, 'total_ot_paid' AS column_name, total_ot_paid AS raw,
           CASE WHEN isnan(total_ot_paid) THEN NULL ELSE total_ot_paid END AS value
    FROM later
    UNION ALL
    SELECT record_id, published_at, 6 AS pos, 'total_other_pay' AS column_name, total_other_pay AS raw,
           CASE WHEN isnan(total_other_pay) THEN NULL ELSE total_other_pay END AS value
    FROM later
),
q AS (
    SELECT column_name, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3
    FROM ref_long GROUP BY column_name
),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT l.record_id, l.published_at, list(l.column_name ORDER BY l.pos) AS outlying_columns
FROM new_long l JOIN f USING (column_name)
WHERE l.raw IS NOT NULL AND (isnan(l.raw) OR l.raw < f.lower OR l.raw > f.upper)
GROUP BY l.record_id, l.published_at
