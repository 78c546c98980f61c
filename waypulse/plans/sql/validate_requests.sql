-- validate_requests: DuckDB statement of the expected result
SELECT request_id, CASE
  WHEN checkpoint IS NULL THEN 'Missing field: checkpoint'
  WHEN day_of_week IS NULL THEN 'Missing field: day_of_week'
  WHEN hour IS NULL THEN 'Missing field: hour'
  WHEN day_of_week NOT IN ('Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday') THEN 'Invalid field: day_of_week'
  WHEN hour < 0 OR hour > 23 THEN 'Invalid field: hour' END AS error
FROM prediction_requests
