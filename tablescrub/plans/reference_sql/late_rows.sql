WITH d AS (SELECT DISTINCT record_id, fiscal_year, published_at FROM payroll)
SELECT record_id, fiscal_year, published_at,
       CAST(floor(date_diff('second', make_timestamp(fiscal_year, 6, 30, 0, 0, 0), published_at) / 86400) AS INTEGER) AS days_late
FROM d
WHERE floor(date_diff('second', make_timestamp(fiscal_year, 6, 30, 0, 0, 0), published_at) / 86400) > 365
