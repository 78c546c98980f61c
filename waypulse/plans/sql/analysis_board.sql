-- analysis_board: DuckDB statement of the expected result
WITH v AS (WITH a AS (WITH cw AS (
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
), pts AS (
  SELECT city, checkpoint, start_time,
         arg_max(coalesce(last_enter_state, 'Unknown'), [lpad(unit_minutes::VARCHAR, 10, '0'), lpad(epoch_us(emitted_at)::VARCHAR, 20, '0'), window_id]) AS enter_state,
         arg_max(coalesce(last_exit_state, 'Unknown'), [lpad(unit_minutes::VARCHAR, 10, '0'), lpad(epoch_us(emitted_at)::VARCHAR, 20, '0'), window_id]) AS exit_state
  FROM cur GROUP BY city, checkpoint, start_time
)
SELECT city, checkpoint, open_enter, traffic_enter, closed_enter, open_exit, traffic_exit, closed_exit,
  total_count, total_enter, total_exit, admin_count, total_enter - admin_count AS non_admin_count,
  total_count - admin_count AS non_admin_reports, CASE WHEN total_enter > 0 THEN open_enter::DOUBLE / total_enter * 100 ELSE 0.0 END AS open_enter_pct, CASE WHEN total_enter > 0 THEN traffic_enter::DOUBLE / total_enter * 100 ELSE 0.0 END AS traffic_enter_pct, CASE WHEN total_enter > 0 THEN closed_enter::DOUBLE / total_enter * 100 ELSE 0.0 END AS closed_enter_pct, CASE WHEN total_exit > 0 THEN open_exit::DOUBLE / total_exit * 100 ELSE 0.0 END AS open_exit_pct, CASE WHEN total_exit > 0 THEN traffic_exit::DOUBLE / total_exit * 100 ELSE 0.0 END AS traffic_exit_pct, CASE WHEN total_exit > 0 THEN closed_exit::DOUBLE / total_exit * 100 ELSE 0.0 END AS closed_exit_pct, CASE WHEN prev_open_enter > 0 THEN (open_enter - prev_open_enter)::DOUBLE / prev_open_enter * 100 WHEN open_enter = 0 THEN 0.0 ELSE 100.0 END AS open_enter_trend, CASE WHEN prev_traffic_enter > 0 THEN (traffic_enter - prev_traffic_enter)::DOUBLE / prev_traffic_enter * 100 WHEN traffic_enter = 0 THEN 0.0 ELSE 100.0 END AS traffic_enter_trend, CASE WHEN prev_closed_enter > 0 THEN (closed_enter - prev_closed_enter)::DOUBLE / prev_closed_enter * 100 WHEN closed_enter = 0 THEN 0.0 ELSE 100.0 END AS closed_enter_trend, CASE WHEN prev_open_exit > 0 THEN (open_exit - prev_open_exit)::DOUBLE / prev_open_exit * 100 WHEN open_exit = 0 THEN 0.0 ELSE 100.0 END AS open_exit_trend, CASE WHEN prev_traffic_exit > 0 THEN (traffic_exit - prev_traffic_exit)::DOUBLE / prev_traffic_exit * 100 WHEN traffic_exit = 0 THEN 0.0 ELSE 100.0 END AS traffic_exit_trend, CASE WHEN prev_closed_exit > 0 THEN (closed_exit - prev_closed_exit)::DOUBLE / prev_closed_exit * 100 WHEN closed_exit = 0 THEN 0.0 ELSE 100.0 END AS closed_exit_trend,
  (SELECT list({'start_time': p.start_time, 'enter_state': p.enter_state, 'exit_state': p.exit_state} ORDER BY p.start_time)
   FROM pts p WHERE p.city = cmp.city AND p.checkpoint = cmp.checkpoint) AS series
FROM cmp), l AS (SELECT city, checkpoint, 'open' AS state, 'enter' AS side, open_enter_pct AS pct, open_enter_trend AS trend FROM a UNION ALL SELECT city, checkpoint, 'open' AS state, 'exit' AS side, open_exit_pct AS pct, open_exit_trend AS trend FROM a UNION ALL SELECT city, checkpoint, 'traffic' AS state, 'enter' AS side, traffic_enter_pct AS pct, traffic_enter_trend AS trend FROM a UNION ALL SELECT city, checkpoint, 'traffic' AS state, 'exit' AS side, traffic_exit_pct AS pct, traffic_exit_trend AS trend FROM a UNION ALL SELECT city, checkpoint, 'closed' AS state, 'enter' AS side, closed_enter_pct AS pct, closed_enter_trend AS trend FROM a UNION ALL SELECT city, checkpoint, 'closed' AS state, 'exit' AS side, closed_exit_pct AS pct, closed_exit_trend AS trend FROM a)
SELECT city, checkpoint, state, side, CAST(floor(pct + 0.5) AS BIGINT) AS pct_rounded, CAST(floor(trend + 0.5) AS BIGINT) AS trend_rounded,
  CASE WHEN trend = 0 THEN 'unchanged'
       WHEN (trend > 0) = (state = 'open') THEN 'better' ELSE 'worse' END AS verdict
FROM l), r AS (WITH a AS (WITH cw AS (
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
), pts AS (
  SELECT city, checkpoint, start_time,
         arg_max(coalesce(last_enter_state, 'Unknown'), [lpad(unit_minutes::VARCHAR, 10, '0'), lpad(epoch_us(emitted_at)::VARCHAR, 20, '0'), window_id]) AS enter_state,
         arg_max(coalesce(last_exit_state, 'Unknown'), [lpad(unit_minutes::VARCHAR, 10, '0'), lpad(epoch_us(emitted_at)::VARCHAR, 20, '0'), window_id]) AS exit_state
  FROM cur GROUP BY city, checkpoint, start_time
)
SELECT city, checkpoint, open_enter, traffic_enter, closed_enter, open_exit, traffic_exit, closed_exit,
  total_count, total_enter, total_exit, admin_count, total_enter - admin_count AS non_admin_count,
  total_count - admin_count AS non_admin_reports, CASE WHEN total_enter > 0 THEN open_enter::DOUBLE / total_enter * 100 ELSE 0.0 END AS open_enter_pct, CASE WHEN total_enter > 0 THEN traffic_enter::DOUBLE / total_enter * 100 ELSE 0.0 END AS traffic_enter_pct, CASE WHEN total_enter > 0 THEN closed_enter::DOUBLE / total_enter * 100 ELSE 0.0 END AS closed_enter_pct, CASE WHEN total_exit > 0 THEN open_exit::DOUBLE / total_exit * 100 ELSE 0.0 END AS open_exit_pct, CASE WHEN total_exit > 0 THEN traffic_exit::DOUBLE / total_exit * 100 ELSE 0.0 END AS traffic_exit_pct, CASE WHEN total_exit > 0 THEN closed_exit::DOUBLE / total_exit * 100 ELSE 0.0 END AS closed_exit_pct, CASE WHEN prev_open_enter > 0 THEN (open_enter - prev_open_enter)::DOUBLE / prev_open_enter * 100 WHEN open_enter = 0 THEN 0.0 ELSE 100.0 END AS open_enter_trend, CASE WHEN prev_traffic_enter > 0 THEN (traffic_enter - prev_traffic_enter)::DOUBLE / prev_traffic_enter * 100 WHEN traffic_enter = 0 THEN 0.0 ELSE 100.0 END AS traffic_enter_trend, CASE WHEN prev_closed_enter > 0 THEN (closed_enter - prev_closed_enter)::DOUBLE / prev_closed_enter * 100 WHEN closed_enter = 0 THEN 0.0 ELSE 100.0 END AS closed_enter_trend, CASE WHEN prev_open_exit > 0 THEN (open_exit - prev_open_exit)::DOUBLE / prev_open_exit * 100 WHEN open_exit = 0 THEN 0.0 ELSE 100.0 END AS open_exit_trend, CASE WHEN prev_traffic_exit > 0 THEN (traffic_exit - prev_traffic_exit)::DOUBLE / prev_traffic_exit * 100 WHEN traffic_exit = 0 THEN 0.0 ELSE 100.0 END AS traffic_exit_trend, CASE WHEN prev_closed_exit > 0 THEN (closed_exit - prev_closed_exit)::DOUBLE / prev_closed_exit * 100 WHEN closed_exit = 0 THEN 0.0 ELSE 100.0 END AS closed_exit_trend,
  (SELECT list({'start_time': p.start_time, 'enter_state': p.enter_state, 'exit_state': p.exit_state} ORDER BY p.start_time)
   FROM pts p WHERE p.city = cmp.city AND p.checkpoint = cmp.checkpoint) AS series
FROM cmp)
SELECT city, checkpoint, CAST(len(series) AS BIGINT) AS points,
  CAST(row_number() OVER (PARTITION BY city ORDER BY len(series) DESC, checkpoint) AS INTEGER) AS rank
FROM a)
SELECT v.city, v.checkpoint, v.state, v.side, r.rank, r.points, v.pct_rounded, v.trend_rounded, v.verdict
FROM v JOIN r USING (city, checkpoint)
