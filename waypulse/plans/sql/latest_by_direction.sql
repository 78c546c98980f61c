-- latest_by_direction: DuckDB statement of the expected result
WITH r AS (SELECT DISTINCT * FROM reports)
SELECT checkpoint,
    arg_max(status, [lpad(epoch_us(sent_time)::VARCHAR, 20, '0'), group_name, lpad(message_id::VARCHAR, 20, '0'), lpad(pos::VARCHAR, 10, '0')]) FILTER (WHERE direction IN ('in','both')) AS enter_status,
    arg_max(sent_time, [lpad(epoch_us(sent_time)::VARCHAR, 20, '0'), group_name, lpad(message_id::VARCHAR, 20, '0'), lpad(pos::VARCHAR, 10, '0')]) FILTER (WHERE direction IN ('in','both')) AS enter_time,
    arg_max(status, [lpad(epoch_us(sent_time)::VARCHAR, 20, '0'), group_name, lpad(message_id::VARCHAR, 20, '0'), lpad(pos::VARCHAR, 10, '0')]) FILTER (WHERE direction IN ('out','both')) AS exit_status,
    arg_max(sent_time, [lpad(epoch_us(sent_time)::VARCHAR, 20, '0'), group_name, lpad(message_id::VARCHAR, 20, '0'), lpad(pos::VARCHAR, 10, '0')]) FILTER (WHERE direction IN ('out','both')) AS exit_time
FROM r GROUP BY checkpoint
