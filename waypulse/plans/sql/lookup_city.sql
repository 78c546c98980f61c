-- lookup_city: DuckDB statement of the expected result
SELECT a.checkpoint, (SELECT min(c.city) FROM city_checkpoints c WHERE c.checkpoint = a.checkpoint) AS city FROM (SELECT DISTINCT checkpoint FROM checkpoint_aliases) a
