WITH changes AS (
    SELECT 'u' AS feed, update_id AS id, agency_name AS label, received_at FROM payroll_updates WHERE agency_name IS NOT NULL
    UNION ALL
    SELECT 'n', restatement_id, agency_name, received_at FROM name_restatements WHERE agency_name IS NOT NULL
),
received AS (
    SELECT label, min(received_at) AS first_received, count(DISTINCT (feed, id)) AS n_changes FROM changes GROUP BY label
),
published AS (
    SELECT agency_name AS label, min(published_at) AS first_published FROM payroll WHERE agency_name IS NOT NULL GROUP BY agency_name
),
fresh AS (
    SELECT r.* FROM received r LEFT JOIN published p ON p.label = r.label AND p.first_published <= r.first_received
    WHERE p.label IS NULL
),
-- DuckDB's levenshtein counts bytes; map each non-ASCII code point to its own control
-- character so that the distance counts code points.
chars AS (
    SELECT DISTINCT unnest(string_split(label, '')) AS ch FROM (SELECT label FROM fresh UNION ALL SELECT label FROM published)
),
wide AS (
    SELECT ch, chr(CAST(row_number() OVER (ORDER BY ch) AS INTEGER)) AS sub FROM chars WHERE ord(ch) > 127
),
codec AS (
    SELECT coalesce(string_agg(ch, '' ORDER BY ch), '') AS f, coalesce(string_agg(sub, '' ORDER BY ch), '') AS t FROM wide
),
near AS (
    SELECT f.label, min((levenshtein(translate(f.label, codec.f, codec.t), translate(p.label, codec.f, codec.t)), p.label)) AS best
    FROM fresh f JOIN published p ON p.first_published <= f.first_received, codec
    WHERE levenshtein(translate(f.label, codec.f, codec.t), translate(p.label, codec.f, codec.t)) <= 2
    GROUP BY f.label
)
SELECT f.label, f.first_received, CAST(f.n_changes AS BIGINT) AS n_changes, n.best[2] AS nearest, CAST(n.best[1] AS INTEGER) AS distance
FROM fresh f LEFT JOIN near n USING (label)
