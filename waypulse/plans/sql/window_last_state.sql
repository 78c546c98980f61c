-- window_last_state: DuckDB statement of the expected result
WITH r AS (SELECT DISTINCT * FROM reports), w AS (
  SELECT *, time_bucket(INTERVAL '1 hour', sent_time AT TIME ZONE 'UTC') AS start_time,
         CASE status WHEN 'open' THEN 'Open' WHEN 'manned' THEN 'Open' WHEN 'traffic' THEN 'Traffic'
                     WHEN 'closed' THEN 'Closed' END AS state,
         direction IN ('in', 'both') AS enter_side, direction IN ('out', 'both') AS exit_side
  FROM r
)
SELECT start_time, checkpoint, arg_max(state || '_Enter', [lpad(epoch_us(sent_time)::VARCHAR, 20, '0'), group_name, lpad(message_id::VARCHAR, 20, '0'), lpad(pos::VARCHAR, 10, '0')]) FILTER (WHERE enter_side) AS last_enter_state,
  arg_max(state || '_Exit', [lpad(epoch_us(sent_time)::VARCHAR, 20, '0'), group_name, lpad(message_id::VARCHAR, 20, '0'), lpad(pos::VARCHAR, 10, '0')]) FILTER (WHERE exit_side) AS last_exit_state FROM w GROUP BY start_time, checkpoint
