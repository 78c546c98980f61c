-- flag_admins: DuckDB statement of the expected result
SELECT c.group_name, c.message_id, c.sender_id,
  EXISTS (SELECT 1 FROM group_admins a WHERE a.group_name = c.group_name AND a.sender_id = c.sender_id) AS is_admin
FROM chat_messages c
