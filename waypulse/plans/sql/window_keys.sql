-- window_keys: DuckDB statement of the expected result
WITH r AS (SELECT DISTINCT * FROM reports), w AS (
  SELECT *, time_bucket(INTERVAL '1 hour', sent_time AT TIME ZONE 'UTC') AS start_time,
         CASE status WHEN 'open' THEN 'Open' WHEN 'manned' THEN 'Open' WHEN 'traffic' THEN 'Traffic'
                     WHEN 'closed' THEN 'Closed' END AS state,
         direction IN ('in', 'both') AS enter_side, direction IN ('out', 'both') AS exit_side
  FROM r
)
SELECT DISTINCT start_time, checkpoint, strftime(start_time, '%Y-%m-%dT%H:%M:%SZ') || '_1 hour_' || checkpoint AS window_id, 60 AS unit_minutes FROM w
