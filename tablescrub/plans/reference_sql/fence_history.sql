WITH
d AS (SELECT DISTINCT ON (record_id) * FROM payroll),
times AS (SELECT DISTINCT published_at AS t FROM d),
long AS (
    UNPIVOT (SELECT published_at, base_salary, regular_hours, regular_gross_paid, ot_hours, total_ot_paid, total_other_pay FROM d)
    ON base_salary, regular_hours, regular_gross_paid, ot_hours, total_ot_paid, total_other_pay INTO NAME column_name VALUE value
),
usable AS (SELECT * FROM long WHERE NOT isnan(value)),
measures AS (
    SELECT unnest(['base_salary', 'regular_hours', 'regular_gross_paid', 'ot_hours', 'total_ot_paid', 'total_other_pay']) AS column_name
),
q AS (
    SELECT t, m.column_name, count(value) AS n, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3
    FROM times CROSS JOIN measures m LEFT JOIN usable u ON u.column_name = m.column_name AND u.published_at <= t
    GROUP BY t, m.column_name
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
moved AS (
    SELECT *, lag(lower) OVER w AS old_lower, lag(upper) OVER w AS old_upper FROM f WINDOW w AS (PARTITION BY column_name ORDER BY t)
),
verdicts AS (
    SELECT m.t, m.column_name, coalesce(value < lower OR value > upper, false) AS now, coalesce(value < old_lower OR value > old_upper, false) AS before
    FROM moved m JOIN usable u ON u.column_name = m.column_name AND u.published_at < t
),
changed AS (
    SELECT t, column_name, count(*) FILTER (now AND NOT before) AS new_outliers, count(*) FILTER (before AND NOT now) AS cleared_outliers
    FROM verdicts GROUP BY t, column_name
)
SELECT t AS published_at, column_name, n, q1, q3, lower, upper,
       coalesce(new_outliers, 0) AS new_outliers, coalesce(cleared_outliers, 0) AS cleared_outliers
FROM f LEFT JOIN changed USING (t, column_name)
