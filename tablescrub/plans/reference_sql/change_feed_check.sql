WITH changes AS (
    SELECT DISTINCT ON (update_id) record_id, update_id, changed_at, received_at FROM payroll_updates
),
copies AS (SELECT record_id, count(*) AS copies FROM payroll_updates GROUP BY record_id),
per AS (
    SELECT record_id, count(*) AS changes, max(changed_at) AS latest,
           list(update_id ORDER BY received_at, update_id) AS by_arrival,
           list(update_id ORDER BY changed_at, update_id) AS by_change
    FROM changes GROUP BY record_id
),
tied AS (
    SELECT c.record_id, count(*) >= 2 AS tied
    FROM changes c JOIN per p ON c.record_id = p.record_id AND c.changed_at = p.latest
    GROUP BY c.record_id
)
SELECT p.record_id, p.changes, c.copies, t.tied, p.by_arrival <> p.by_change AS out_of_order
FROM per p JOIN copies c USING (record_id) JOIN tied t USING (record_id)
WHERE p.changes >= 2 OR c.copies > p.changes
