-- scan_windows: DuckDB statement of the expected result
WITH cw AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY window_id ORDER BY emitted_at DESC,
        total_count DESC, admin_count DESC, open_enter DESC, traffic_enter DESC, closed_enter DESC,
        open_exit DESC, traffic_exit DESC, closed_exit DESC,
        last_enter_state DESC NULLS LAST, last_exit_state DESC NULLS LAST) AS rn
    FROM checkpoint_windows) WHERE rn = 1
)
SELECT * EXCLUDE (rn) FROM cw WHERE start_time >= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND start_time < TIMESTAMPTZ '2025-03-10 00:00:00+00'
