-- normalize_messages: DuckDB statement of the expected result
SELECT group_name, message_id, sender_id, sent_time, text, reply_to_id IS NOT NULL AS is_reply FROM chat_messages WHERE text IS NOT NULL AND length(text) > 0
