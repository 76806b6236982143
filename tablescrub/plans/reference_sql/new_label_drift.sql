WITH labels AS (
    SELECT agency_name AS s, min(fiscal_year) AS first_year FROM payroll WHERE agency_name IS NOT NULL GROUP BY agency_name
),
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
enc AS (SELECT s, first_year, translate(s, codec.f, codec.t) AS e FROM labels, codec),
y0 AS (SELECT min(fiscal_year) AS y FROM payroll WHERE agency_name IS NOT NULL),
new AS (
    SELECT p.fiscal_year, p.agency_name AS label, count(*) AS n_rows
    FROM payroll p JOIN labels l ON l.s = p.agency_name AND l.first_year = p.fiscal_year
    WHERE p.fiscal_year > (SELECT y FROM y0)
    GROUP BY p.fiscal_year, p.agency_name
),
near AS (
    SELECT a.s AS label, arg_min(b.s, (levenshtein(a.e, b.e), b.s)) AS nearest,
           min(levenshtein(a.e, b.e)) AS distance
    FROM enc a JOIN enc b ON b.first_year < a.first_year AND abs(length(a.e) - length(b.e)) <= 2
    WHERE levenshtein(a.e, b.e) BETWEEN 1 AND 2
    GROUP BY a.s
)
SELECT n.fiscal_year, n.label, n.n_rows, near.nearest, CAST(near.distance AS INTEGER) AS distance
FROM new n LEFT JOIN near ON near.label = n.label
