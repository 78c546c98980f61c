-- admin_split: DuckDB statement of the expected result
WITH cw AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY window_id ORDER BY emitted_at DESC,
        total_count DESC, admin_count DESC, open_enter DESC, traffic_enter DESC, closed_enter DESC,
        open_exit DESC, traffic_exit DESC, closed_exit DESC,
        last_enter_state DESC NULLS LAST, last_exit_state DESC NULLS LAST) AS rn
    FROM checkpoint_windows) WHERE rn = 1
), cur AS (SELECT * FROM cw WHERE start_time >= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND start_time < TIMESTAMPTZ '2025-03-10 00:00:00+00' AND city IS NOT NULL),
tot AS (
  SELECT city, checkpoint, sum(open_enter)::BIGINT AS open_enter, sum(traffic_enter)::BIGINT AS traffic_enter,
  sum(closed_enter)::BIGINT AS closed_enter, sum(open_exit)::BIGINT AS open_exit,
  sum(traffic_exit)::BIGINT AS traffic_exit, sum(closed_exit)::BIGINT AS closed_exit,
  sum(total_count)::BIGINT AS total_count, sum(admin_count)::BIGINT AS admin_count FROM cur GROUP BY city, checkpoint
), t AS (
  SELECT *, open_enter + traffic_enter + closed_enter AS total_enter,
         open_exit + traffic_exit + closed_exit AS total_exit FROM tot
)
SELECT city, checkpoint, admin_count, total_enter - admin_count AS non_admin_count, total_count - admin_count AS non_admin_reports FROM t
