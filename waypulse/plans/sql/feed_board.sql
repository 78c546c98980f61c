-- feed_board: DuckDB statement of the expected result
WITH scanned AS (
  SELECT doc_id, message_id, group_name,
         CASE WHEN regexp_full_match(sent_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(sent_time AS TIMESTAMPTZ) END AS sent_time,
         text, is_admin, is_reply
  FROM archived_messages
), terms AS (
  SELECT checkpoint, alias AS term FROM checkpoint_aliases WHERE length(alias) > 0
  UNION SELECT checkpoint, checkpoint FROM checkpoint_aliases
  UNION SELECT checkpoint, checkpoint FROM city_checkpoints
), cc AS (SELECT DISTINCT city, checkpoint, priority FROM city_checkpoints),
fresh AS (SELECT * FROM scanned WHERE sent_time >= TIMESTAMPTZ '2025-03-25 00:00:00+00' AND sent_time < TIMESTAMPTZ '2025-04-01 00:00:00+00'),
feedmsg AS (
  SELECT * FROM fresh f WHERE f.is_reply IS TRUE OR NOT EXISTS (
    SELECT 1 FROM keywords k WHERE k.kind = 'question' AND k.code = 'feed' AND strpos(f.text, k.keyword) > 0)
), tagged AS (
  SELECT cc.city, f.doc_id, arg_min(cc.checkpoint, cc.priority) AS checkpoint
  FROM feedmsg f JOIN terms t ON strpos(f.text, t.term) > 0 JOIN cc ON cc.checkpoint = t.checkpoint
  GROUP BY cc.city, f.doc_id
), lf AS (
  SELECT t.city, CAST(row_number() OVER (PARTITION BY t.city ORDER BY f.sent_time DESC, f.doc_id DESC) AS INTEGER) AS rank,
         t.checkpoint, f.doc_id, f.group_name, f.message_id, f.sent_time, f.text, f.is_admin, f.is_reply
  FROM tagged t JOIN feedmsg f USING (doc_id)
), per AS (
  SELECT city, group_name, message_id, arg_max(doc_id, doc_id) AS doc_id FROM lf GROUP BY ALL
), j AS (SELECT lf.* FROM lf JOIN per USING (city, group_name, message_id, doc_id)),
s AS (SELECT *, floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(sent_time)) / 1000000.0)::BIGINT AS secs FROM j)
SELECT city, group_name, message_id,
  CAST(row_number() OVER (PARTITION BY city ORDER BY sent_time DESC, group_name DESC, message_id DESC) AS INTEGER) AS rank,
  doc_id, checkpoint, sent_time, text, is_admin, is_reply,
  CASE WHEN secs < 60 THEN secs WHEN secs < 3600 THEN secs // 60 ELSE secs // 3600 END AS age_value,
  CASE WHEN secs < 60 THEN 'seconds' WHEN secs < 3600 THEN 'minutes' ELSE 'hours' END AS age_unit
FROM s
