-- classify_direction: DuckDB statement of the expected result
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY group_name, message_id
      ORDER BY text DESC NULLS LAST, sent_time DESC NULLS LAST, sender_id DESC NULLS LAST,
               reply_to_id DESC NULLS LAST) AS rn
  FROM chat_messages
), chosen AS (SELECT * FROM ranked WHERE rn = 1),
own AS (SELECT * FROM chosen WHERE text IS NOT NULL AND length(text) > 0),
admins AS (SELECT DISTINCT group_name, sender_id FROM group_admins),
msgs AS (
  SELECT m.group_name, m.message_id, m.sent_time,
         CASE WHEN p.text IS NOT NULL THEN p.text || ' => ' || m.text ELSE m.text END AS text,
         (a.sender_id IS NOT NULL) AS is_admin, (m.reply_to_id IS NOT NULL) AS is_reply
  FROM own m
  LEFT JOIN own p ON p.group_name = m.group_name AND p.message_id = m.reply_to_id
  LEFT JOIN admins a ON a.group_name = m.group_name AND a.sender_id = m.sender_id
), marked AS (
  SELECT *, regexp_replace(
      regexp_replace(
        regexp_replace(text, '(\p{So})(\s|$)', '\1' || chr(57344) || '\2', 'g'),
        '([\x{10000}-\x{10FFFF}])' || chr(57344), '\1', 'g'),
      '([.!?,\n])', '\1' || chr(57344), 'g') AS marked_text
  FROM msgs
), pieces AS (
  SELECT group_name, message_id, sent_time, is_admin, is_reply,
         CASE WHEN is_reply THEN [text]
              ELSE list_filter(list_transform(string_split(marked_text, chr(57344)),
                       lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                       lambda x: length(x) > 0) END AS parts
  FROM marked
), sentences AS (
  SELECT group_name || '-' || CAST(message_id AS VARCHAR) || '-' || CAST(pos AS VARCHAR) AS report_id,
         group_name, message_id, CAST(pos AS INTEGER) AS pos, sent_time, is_admin, is_reply, sentence
  FROM (SELECT group_name, message_id, sent_time, is_admin, is_reply,
               unnest(parts) AS sentence, unnest(range(len(parts))) AS pos FROM pieces)
), kept AS (
  SELECT * FROM sentences s
  WHERE s.is_reply OR NOT EXISTS (
    SELECT 1 FROM keywords k WHERE k.kind = 'question' AND k.code = 'pipeline'
      AND strpos(s.sentence, k.keyword) > 0)
), alias_map AS (
  SELECT alias, min(checkpoint) AS checkpoint FROM checkpoint_aliases
  WHERE length(alias) > 0 GROUP BY alias
), hits AS (
  SELECT s.report_id, a.checkpoint, strpos(s.sentence, a.alias) AS hit_at, length(a.alias) AS hit_len
  FROM kept s JOIN alias_map a ON strpos(s.sentence, a.alias) > 0
), best_cp AS (
  SELECT report_id, arg_min(checkpoint, [hit_at, -hit_len]) AS checkpoint FROM hits GROUP BY report_id
), status_hit AS (
  SELECT s.report_id, arg_min(k.code, [k.priority]) AS status
  FROM kept s JOIN keywords k ON k.kind = 'status' AND strpos(s.sentence, k.keyword) > 0
  GROUP BY s.report_id
), dir_hit AS (
  SELECT s.report_id, arg_min(k.code, [k.priority]) AS direction
  FROM kept s JOIN keywords k ON k.kind = 'direction' AND strpos(s.sentence, k.keyword) > 0
  GROUP BY s.report_id
), city_of AS (
  SELECT checkpoint, min(city) AS city FROM city_checkpoints GROUP BY checkpoint
)
SELECT s.report_id, s.sentence, coalesce(h.direction, 'both') AS direction FROM kept s LEFT JOIN dir_hit h USING (report_id)
