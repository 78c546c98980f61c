-- latest_report: DuckDB statement of the expected result
WITH r AS (SELECT DISTINCT * FROM reports),
lb AS (SELECT * FROM r WHERE sent_time >= TIMESTAMPTZ '2025-03-27 00:00:00+00' AND sent_time < TIMESTAMPTZ '2025-04-01 00:00:00+00' AND city IS NOT NULL)
SELECT city, checkpoint,
  arg_max(status, [lpad(epoch_us(sent_time)::VARCHAR, 20, '0'), group_name, lpad(message_id::VARCHAR, 20, '0'), lpad(pos::VARCHAR, 10, '0')]) AS last_status,
  arg_max(direction, [lpad(epoch_us(sent_time)::VARCHAR, 20, '0'), group_name, lpad(message_id::VARCHAR, 20, '0'), lpad(pos::VARCHAR, 10, '0')]) AS last_direction,
  max(sent_time) AS update_time,
  list({'status': status, 'direction': direction, 'sent_time': sent_time}
       ORDER BY sent_time DESC, group_name DESC, message_id DESC, pos DESC) AS history
FROM lb GROUP BY city, checkpoint
