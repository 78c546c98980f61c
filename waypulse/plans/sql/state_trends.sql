-- state_trends: DuckDB statement of the expected result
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
), prev AS (
  SELECT city, checkpoint, sum(open_enter)::BIGINT AS open_enter, sum(traffic_enter)::BIGINT AS traffic_enter,
  sum(closed_enter)::BIGINT AS closed_enter, sum(open_exit)::BIGINT AS open_exit,
  sum(traffic_exit)::BIGINT AS traffic_exit, sum(closed_exit)::BIGINT AS closed_exit,
  sum(total_count)::BIGINT AS total_count, sum(admin_count)::BIGINT AS admin_count FROM cw WHERE start_time >= TIMESTAMPTZ '2025-02-24 00:00:00+00' AND start_time < TIMESTAMPTZ '2025-03-03 00:00:00+00' AND city IS NOT NULL GROUP BY city, checkpoint
), cmp AS (
  SELECT t.*, coalesce(p.open_enter, 0) AS prev_open_enter, coalesce(p.traffic_enter, 0) AS prev_traffic_enter,
         coalesce(p.closed_enter, 0) AS prev_closed_enter, coalesce(p.open_exit, 0) AS prev_open_exit,
         coalesce(p.traffic_exit, 0) AS prev_traffic_exit, coalesce(p.closed_exit, 0) AS prev_closed_exit
  FROM t LEFT JOIN prev p USING (city, checkpoint)
)
SELECT city, checkpoint, CASE WHEN prev_open_enter > 0 THEN (open_enter - prev_open_enter)::DOUBLE / prev_open_enter * 100 WHEN open_enter = 0 THEN 0.0 ELSE 100.0 END AS open_enter_trend, CASE WHEN prev_traffic_enter > 0 THEN (traffic_enter - prev_traffic_enter)::DOUBLE / prev_traffic_enter * 100 WHEN traffic_enter = 0 THEN 0.0 ELSE 100.0 END AS traffic_enter_trend, CASE WHEN prev_closed_enter > 0 THEN (closed_enter - prev_closed_enter)::DOUBLE / prev_closed_enter * 100 WHEN closed_enter = 0 THEN 0.0 ELSE 100.0 END AS closed_enter_trend, CASE WHEN prev_open_exit > 0 THEN (open_exit - prev_open_exit)::DOUBLE / prev_open_exit * 100 WHEN open_exit = 0 THEN 0.0 ELSE 100.0 END AS open_exit_trend, CASE WHEN prev_traffic_exit > 0 THEN (traffic_exit - prev_traffic_exit)::DOUBLE / prev_traffic_exit * 100 WHEN traffic_exit = 0 THEN 0.0 ELSE 100.0 END AS traffic_exit_trend, CASE WHEN prev_closed_exit > 0 THEN (closed_exit - prev_closed_exit)::DOUBLE / prev_closed_exit * 100 WHEN closed_exit = 0 THEN 0.0 ELSE 100.0 END AS closed_exit_trend FROM cmp
