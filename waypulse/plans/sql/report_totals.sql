-- report_totals: DuckDB statement of the expected result
WITH r AS (SELECT DISTINCT * FROM reports)
SELECT count(*)::BIGINT AS total_reports, (count(*) FILTER (WHERE is_admin))::BIGINT AS admin_reports,
       (count(*) - count(*) FILTER (WHERE is_admin))::BIGINT AS non_admin_reports
FROM r WHERE sent_time >= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND sent_time < TIMESTAMPTZ '2025-03-10 00:00:00+00'
