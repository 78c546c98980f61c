-- checkpoint_window_counts: DuckDB statement of the expected result
WITH r AS (SELECT DISTINCT * FROM reports), w AS (
  SELECT *, time_bucket(INTERVAL '1 hour', sent_time AT TIME ZONE 'UTC') AS start_time,
         CASE status WHEN 'open' THEN 'Open' WHEN 'manned' THEN 'Open' WHEN 'traffic' THEN 'Traffic'
                     WHEN 'closed' THEN 'Closed' END AS state,
         direction IN ('in', 'both') AS enter_side, direction IN ('out', 'both') AS exit_side
  FROM r
)
SELECT start_time, checkpoint, min(city) AS city, count(*) AS total_count, count(*) FILTER (WHERE is_admin) AS admin_count,
  count(*) FILTER (WHERE enter_side AND state = 'Open') AS open_enter,
  count(*) FILTER (WHERE enter_side AND state = 'Traffic') AS traffic_enter,
  count(*) FILTER (WHERE enter_side AND state = 'Closed') AS closed_enter,
  count(*) FILTER (WHERE exit_side AND state = 'Open') AS open_exit,
  count(*) FILTER (WHERE exit_side AND state = 'Traffic') AS traffic_exit,
  count(*) FILTER (WHERE exit_side AND state = 'Closed') AS closed_exit FROM w GROUP BY start_time, checkpoint
