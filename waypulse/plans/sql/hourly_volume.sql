-- hourly_volume: DuckDB statement of the expected result
WITH r AS (SELECT DISTINCT * FROM reports)
SELECT time_bucket(INTERVAL '1 hour', sent_time AT TIME ZONE 'UTC') AS time, count(*)::BIGINT AS total_reports FROM r WHERE sent_time >= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND sent_time < TIMESTAMPTZ '2025-03-10 00:00:00+00' GROUP BY 1
