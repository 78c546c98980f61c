-- dimension_totals: DuckDB statement of the expected result
WITH r AS (SELECT DISTINCT * FROM reports), wk AS (SELECT * FROM r WHERE sent_time >= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND sent_time < TIMESTAMPTZ '2025-03-10 00:00:00+00'), members AS (
  SELECT 'checkpoint' AS dimension, checkpoint AS value FROM (SELECT DISTINCT checkpoint FROM checkpoint_aliases)
  UNION ALL SELECT 'city', city FROM (SELECT DISTINCT city FROM city_checkpoints)
  UNION ALL SELECT 'status', code FROM (SELECT DISTINCT code FROM keywords WHERE kind = 'status')
  UNION ALL SELECT 'direction', code FROM (SELECT DISTINCT code FROM keywords WHERE kind = 'direction')
  UNION ALL SELECT 'group', code FROM (SELECT DISTINCT code FROM keywords WHERE kind = 'group')
),
hits AS (
  SELECT 'checkpoint' AS dimension, checkpoint AS value FROM wk
  UNION ALL SELECT 'city', city FROM wk
  UNION ALL SELECT 'status', status FROM wk
  UNION ALL SELECT 'direction', direction FROM wk
  UNION ALL SELECT 'group', group_name FROM wk
), dims AS (
  SELECT m.dimension, m.value,
         CASE WHEN m.dimension = 'direction' THEN m.value ELSE replace(m.value, '_', ' ') END AS label,
         (SELECT count(*) FROM hits h WHERE h.dimension = m.dimension AND h.value = m.value)::BIGINT AS n
  FROM members m WHERE (SELECT count(*) FROM wk) > 0
)
SELECT * FROM dims
