-- cyclical_features: DuckDB statement of the expected result
WITH v AS (
  SELECT request_id, CAST(list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], day_of_week) - 1 AS INTEGER) AS day_num, hour
  FROM prediction_requests
  WHERE checkpoint IS NOT NULL AND day_of_week IN ('Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday')
    AND hour BETWEEN 0 AND 23)
SELECT request_id, day_num, sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * day_num / 7) AS day_sin, cos(2 * pi() * day_num / 7) AS day_cos FROM v
