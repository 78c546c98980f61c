-- encode_checkpoint: DuckDB statement of the expected result
WITH vocab AS (
  SELECT checkpoint, CAST(row_number() OVER (ORDER BY checkpoint) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT checkpoint FROM reports WHERE status IN ('open', 'manned', 'traffic'))
), n AS (SELECT count(*) AS size FROM vocab),
v AS (
  SELECT request_id, CAST(list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], day_of_week) - 1 AS INTEGER) AS day_num, hour,
         CASE WHEN starts_with(checkpoint, 'checkpoint_') THEN substr(checkpoint, 12) ELSE checkpoint END AS name
  FROM prediction_requests
  WHERE checkpoint IS NOT NULL AND day_of_week IN ('Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday')
    AND hour BETWEEN 0 AND 23)
SELECT v.request_id, vocab.idx AS checkpoint_index,
  list_concat([sin(2 * pi() * hour / 24), cos(2 * pi() * hour / 24), sin(2 * pi() * day_num / 7), cos(2 * pi() * day_num / 7)],
              list_transform(range((SELECT size FROM n)), lambda i: CASE WHEN i = vocab.idx THEN 1.0 ELSE 0.0 END)) AS features
FROM v LEFT JOIN vocab ON vocab.checkpoint = v.name
