-- archive_messages: DuckDB statement of the expected result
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
)
SELECT group_name, message_id, sent_time, text, is_admin, is_reply, CAST(sent_time AT TIME ZONE 'UTC' AS DATE) AS sent_date FROM msgs
