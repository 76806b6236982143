WITH RECURSIVE
labels AS (
    SELECT agency_name AS s, count(*) AS n FROM payroll WHERE agency_name IS NOT NULL GROUP BY agency_name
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
enc AS (SELECT s, n, translate(s, codec.f, codec.t) AS e FROM labels, codec),
distances AS (SELECT CAST(unnest([1, 2, 3, 4, 5]) AS INTEGER) AS d),
pairs AS (
    SELECT d, a.s AS search_name, b.s AS map_name
    FROM enc a JOIN enc b ON a.s <> b.s AND abs(length(a.e) - length(b.e)) <= 5 AND levenshtein(a.e, b.e) <= 5
    JOIN distances ON levenshtein(a.e, b.e) <= d
),
reach(d, a, b) AS (
    SELECT d, search_name, map_name FROM pairs
    UNION
    SELECT r.d, r.a, p.map_name FROM reach r JOIN pairs p ON r.b = p.search_name AND r.d = p.d
),
clusters AS (SELECT d, a AS value, least(a, min(b)) AS cluster FROM reach GROUP BY d, a),
members AS (SELECT c.d, c.value, c.cluster, l.n AS count FROM clusters c JOIN labels l ON l.s = c.value),
sizes AS (SELECT d, cluster, count(*) AS size FROM members GROUP BY d, cluster),
member_chars AS (SELECT d, cluster, value, unnest(list_distinct(string_split(value, ''))) AS ch FROM members),
holders AS (SELECT d, cluster, ch, count(*) AS h FROM member_chars GROUP BY d, cluster, ch),
differing AS (
    SELECT h.d, h.cluster, string_agg(h.ch, '' ORDER BY h.ch) AS differing
    FROM holders h JOIN sizes s USING (d, cluster)
    WHERE h.h < s.size
    GROUP BY h.d, h.cluster
),
best AS (SELECT d, cluster, arg_max(value, (count, value)) AS spelling FROM members GROUP BY d, cluster),
corrections AS (
    SELECT m.d, m.value AS original, b.spelling AS correctness
    FROM members m JOIN differing f USING (d, cluster) JOIN best b USING (d, cluster)
    WHERE regexp_full_match(f.differing, '\pL+')
),
grouped AS (
    SELECT d, count(*) AS clusters, sum(size) AS labels, max(size) AS largest_cluster FROM sizes GROUP BY d
),
checked AS (
    SELECT distances.d, p.agency_name AS name, coalesce(c.correctness, p.agency_name) AS corrected, a.agency_name AS official
    FROM payroll p CROSS JOIN distances
    LEFT JOIN corrections c ON c.original = p.agency_name AND c.d = distances.d
    LEFT JOIN agencies a ON a.payroll_number = p.payroll_number
),
counted AS (
    SELECT d, count(*) FILTER (corrected <> name) AS changed_rows, count(official) AS checked_rows,
           count(*) FILTER (official = name) AS right_before, count(*) FILTER (official = corrected) AS right_after
    FROM checked GROUP BY d
)
SELECT distances.d AS max_distance, coalesce(clusters, 0) AS clusters, CAST(coalesce(labels, 0) AS BIGINT) AS labels,
       coalesce(largest_cluster, 0) AS largest_cluster, coalesce(changed_rows, 0) AS changed_rows,
       coalesce(checked_rows, 0) AS checked_rows, coalesce(right_before, 0) AS right_before, coalesce(right_after, 0) AS right_after
FROM distances LEFT JOIN grouped USING (d) LEFT JOIN counted USING (d)
