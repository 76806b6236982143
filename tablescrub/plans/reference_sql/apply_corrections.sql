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
pairs AS (
    SELECT a.s AS search_name, b.s AS map_name, CAST(levenshtein(a.e, b.e) AS INTEGER) AS levenshtein
    FROM enc a JOIN enc b ON a.s <> b.s AND abs(length(a.e) - length(b.e)) <= 2
    WHERE levenshtein(a.e, b.e) BETWEEN 1 AND 2
),
reach(a, b) AS (
    SELECT search_name, map_name FROM pairs
    UNION
    SELECT r.a, p.map_name FROM reach r JOIN pairs p ON r.b = p.search_name
),
clusters AS (SELECT a AS value, least(a, min(b)) AS cluster FROM reach GROUP BY a),
members AS (
    SELECT c.value, c.cluster, CAST(l.n AS BIGINT) AS count FROM clusters c JOIN labels l ON l.s = c.value
),
sizes AS (SELECT cluster, CAST(count(*) AS BIGINT) AS size FROM members GROUP BY cluster),
member_chars AS (
    SELECT cluster, value, unnest(list_distinct(string_split(value, ''))) AS ch FROM members
),
holders AS (SELECT cluster, ch, count(*) AS h FROM member_chars GROUP BY cluster, ch),
differing AS (
    SELECT h.cluster, string_agg(h.ch, '' ORDER BY h.ch) AS differing
    FROM holders h JOIN sizes s USING (cluster)
    WHERE h.h < s.size
    GROUP BY h.cluster
),
classified AS (
    SELECT s.cluster, s.size, coalesce(d.differing, '') AS differing,
           coalesce(regexp_full_match(d.differing, '\pL+'), false) AS letters_only
    FROM sizes s LEFT JOIN differing d USING (cluster)
),
best AS (
    SELECT cluster, arg_max(value, (count, value)) AS spelling, max(count) AS count
    FROM members GROUP BY cluster
),
rules AS (
    SELECT c.cluster,
           CASE WHEN c.letters_only THEN 'frequency' ELSE 'stem' END AS rule,
           CASE WHEN c.letters_only THEN b.spelling ELSE translate(c.cluster, c.differing, '') END AS correctness
    FROM classified c JOIN best b USING (cluster)
),
corrections AS (
    SELECT m.value AS original, r.correctness, m.count, r.rule
    FROM members m JOIN rules r USING (cluster)
)
SELECT p.* REPLACE (coalesce(c.correctness, p.agency_name) AS agency_name)
FROM payroll p LEFT JOIN (SELECT original, correctness FROM corrections WHERE rule = 'frequency') c
  ON p.agency_name = c.original
