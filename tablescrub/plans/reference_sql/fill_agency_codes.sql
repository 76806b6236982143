WITH
official AS (SELECT DISTINCT agency_name AS s FROM agencies WHERE agency_name IS NOT NULL),
typed AS (
    SELECT DISTINCT agency_name AS s FROM payroll
    WHERE agency_name IS NOT NULL AND agency_name NOT IN (SELECT s FROM official)
),
labels AS (SELECT s FROM official UNION SELECT s FROM typed),
-- DuckDB's levenshtein counts bytes; map each non-ASCII code point to its own control
-- character so that the distance counts code points.
chars AS (SELECT DISTINCT unnest(string_split(s, '')) AS ch FROM labels),
wide AS (
    SELECT ch, chr(CAST(row_number() OVER (ORDER BY ch) AS INTEGER)) AS sub FROM chars WHERE ord(ch) > 127
),
codec AS (
    SELECT coalesce(string_agg(ch, '' ORDER BY ch), '') AS f, coalesce(string_agg(sub, '' ORDER BY ch), '') AS t
    FROM wide
),
enc AS (SELECT s, translate(s, codec.f, codec.t) AS e FROM labels, codec),
distances AS (
    SELECT t.s AS typed, o.s AS official, levenshtein(te.e, oe.e) AS d
    FROM typed t JOIN enc te ON te.s = t.s, official o JOIN enc oe ON oe.s = o.s
),
nearest AS (
    SELECT typed, list(official) AS names
    FROM (SELECT * FROM distances WHERE d <= 2 QUALIFY rank() OVER (PARTITION BY typed ORDER BY d) = 1)
    GROUP BY typed
),
repaired AS (
    SELECT p.*, CASE WHEN len(n.names) = 1 THEN n.names[1]
                     WHEN list_contains(n.names, a.agency_name) THEN a.agency_name
                     ELSE p.agency_name END AS repaired
    FROM payroll p LEFT JOIN nearest n ON n.typed = p.agency_name LEFT JOIN agencies a ON a.payroll_number = p.payroll_number
),
codes AS (SELECT agency_name, min(payroll_number) AS code FROM agencies GROUP BY agency_name HAVING count(*) = 1)
SELECT p.record_id, p.delivery_id, p.fiscal_year, coalesce(p.payroll_number, c.code) AS payroll_number, p.agency_name, p.last_name, p.first_name, p.mid_init, p.agency_start_date, p.work_location_borough, p.title_description, p.leave_status_as_of_june_30, p.base_salary, p.pay_basis, p.regular_hours, p.regular_gross_paid, p.ot_hours, p.total_ot_paid, p.total_other_pay, p.published_at,
       p.payroll_number IS NULL AND c.code IS NOT NULL AS filled
FROM repaired p LEFT JOIN codes c ON c.agency_name = p.repaired
