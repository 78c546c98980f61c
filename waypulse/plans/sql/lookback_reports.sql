-- lookback_reports: DuckDB statement of the expected result
SELECT * FROM reports WHERE sent_time >= TIMESTAMPTZ '2025-03-27 00:00:00+00' AND sent_time < TIMESTAMPTZ '2025-04-01 00:00:00+00'
