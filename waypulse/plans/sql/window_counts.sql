-- window_counts: DuckDB statement of the expected result
WITH r AS (SELECT DISTINCT * FROM reports), w AS (
  SELECT *, time_bucket(INTERVAL '1 hour', sent_time AT TIME ZONE 'UTC') AS start_time,
         CASE status WHEN 'open' THEN 'Open' WHEN 'manned' THEN 'Open' WHEN 'traffic' THEN 'Traffic'
                     WHEN 'closed' THEN 'Closed' END AS state,
         direction IN ('in', 'both') AS enter_side, direction IN ('out', 'both') AS exit_side
  FROM r
), members AS (
  SELECT 'checkpoint' AS dimension, checkpoint AS value FROM (SELECT DISTINCT checkpoint FROM checkpoint_aliases)
  UNION ALL SELECT 'city', city FROM (SELECT DISTINCT city FROM city_checkpoints)
  UNION ALL SELECT 'status', code FROM (SELECT DISTINCT code FROM keywords WHERE kind = 'status')
  UNION ALL SELECT 'direction', code FROM (SELECT DISTINCT code FROM keywords WHERE kind = 'direction')
  UNION ALL SELECT 'group', code FROM (SELECT DISTINCT code FROM keywords WHERE kind = 'group')
), wins AS (SELECT DISTINCT start_time FROM w),
hits AS (
  SELECT start_time, 'checkpoint' AS dimension, checkpoint AS value FROM w
  UNION ALL SELECT start_time, 'city', city FROM w
  UNION ALL SELECT start_time, 'status', status FROM w
  UNION ALL SELECT start_time, 'direction', direction FROM w
  UNION ALL SELECT start_time, 'group', group_name FROM w
), counted AS (SELECT start_time, dimension, value, count(*) AS n FROM hits GROUP BY ALL)
SELECT strftime(x.start_time, '%Y-%m-%dT%H:%M:%SZ') || '_1 hour' AS window_id, x.start_time, 60 AS unit_minutes,
       x.dimension, x.value, coalesce(c.n, 0)::BIGINT AS n
FROM (SELECT * FROM wins, members) x
LEFT JOIN counted c ON c.start_time = x.start_time AND c.dimension = x.dimension AND c.value = x.value
UNION ALL
SELECT strftime(start_time, '%Y-%m-%dT%H:%M:%SZ') || '_1 hour', start_time, 60, 'total', 'all', count(*)::BIGINT FROM w GROUP BY start_time
UNION ALL
SELECT strftime(start_time, '%Y-%m-%dT%H:%M:%SZ') || '_1 hour', start_time, 60, 'total', 'admin', (count(*) FILTER (WHERE is_admin))::BIGINT FROM w GROUP BY start_time
