-- tag_city_messages: DuckDB statement of the expected result
WITH terms AS (
  SELECT checkpoint, alias AS term FROM checkpoint_aliases WHERE length(alias) > 0
  UNION SELECT checkpoint, checkpoint FROM checkpoint_aliases
  UNION SELECT checkpoint, checkpoint FROM city_checkpoints
), cc AS (SELECT DISTINCT city, checkpoint, priority FROM city_checkpoints)
SELECT cc.city, a.doc_id, arg_min(cc.checkpoint, cc.priority) AS checkpoint
FROM archived_messages a JOIN terms t ON strpos(a.text, t.term) > 0 JOIN cc ON cc.checkpoint = t.checkpoint
GROUP BY cc.city, a.doc_id
